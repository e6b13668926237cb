"""Feature-adoption analytics on Apache Spark.

Given a log of feature usage events, the library computes adoption tiers and usage trends per user
and feature, and each feature's conversion rate from first use to power user.

Terminology: a *use* is one valid event in the log. A *pair* is a (user, feature) combination.
Each pair has an adoption *tier*: ``first_use``, ``occasional``, ``regular`` or ``power_user``.
"""

from tierwise.functions.tiers import TierRules
from tierwise.session import build_session
from tierwise.settings import Settings
from tierwise.sources.binding import EventMapping, UserMapping, bind_events, bind_users
from tierwise.sources.store import TableStore

__all__ = [
    "EventMapping",
    "Settings",
    "TableStore",
    "TierRules",
    "UserMapping",
    "bind_events",
    "bind_users",
    "build_session",
]
