"""Text built from table columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentence each zone is embedded from: name, borough, type, then this
# fixed suffix.  It must stay as written so embeddings stay comparable.
ZONE_TEXT_FORMAT = "%s, %s, %s zone, New York City"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zone_text(name="zone_name", borough="borough", zone_type="zone_type") -> Column:
    """'<name>, <borough>, <type> zone, New York City' from the stored strings.

    No trimming, case change or normalisation: stray spaces and accents pass
    through, so equal strings give equal texts.
    """
    return F.format_string(ZONE_TEXT_FORMAT, _col(name), _col(borough), _col(zone_type))
