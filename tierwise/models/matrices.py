"""Convert the parameters of a small fitted model to Spark literals."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def matrix_literal(matrix: np.ndarray) -> Column:
    """Return a matrix as one constant array of rows, far faster to plan than a literal per cell."""
    return from_json(lit(json.dumps(matrix.tolist())), "array<array<double>>")
