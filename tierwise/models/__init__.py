"""Predictive models and estimates built from the usage log.

Each predictive model holds out the end of the log and returns the actual outcome alongside its
prediction, so its accuracy can be evaluated directly from its output.
"""
