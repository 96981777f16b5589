"""Topic naming rules.

The shared topic every hit is published to, the prefix of the per-app
topics, and the broker's rule for legal topic names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shared topic that receives every published hit.
MAIN_TOPIC = "common"
# Prefix of the per-application topics: prefix + app.
APP_TOPIC_PREFIX = "app_name-"
# Legal topic name: 1 to 249 of ASCII letters, digits, '.', '_' and '-'.
TOPIC_NAME_PATTERN = r"\A[A-Za-z0-9._-]{1,249}\z"
# Whole-name match of every app topic (the reporter's subscription).
APP_TOPIC_PATTERN = "app_name-.*"

LOG_APPEND_TIME = "LogAppendTime"
CREATE_TIME = "CreateTime"


def app_topic(app: Column) -> Column:
    """Destination topic of an app: the prefix plus the app, case kept."""
    return F.concat(F.lit(APP_TOPIC_PREFIX), app)


def is_legal_topic(name: Column) -> Column:
    """True when ``name`` is a legal topic name; false for null."""
    return F.coalesce(name.rlike(TOPIC_NAME_PATTERN), F.lit(False))


def whole_match(name: Column, pattern: str) -> Column:
    """True when the whole of ``name`` matches the regular expression.

    ``rlike`` alone finds a match anywhere in the string, so the pattern is
    anchored at both ends; ``\\z`` also refuses a trailing line break.
    """
    return F.coalesce(name.rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))


def time_type_name(timestamp_type: Column) -> Column:
    """Name of a stored record's time type: 1 is append time, else create time."""
    return F.when(timestamp_type == 1, F.lit(LOG_APPEND_TIME)).otherwise(F.lit(CREATE_TIME))
