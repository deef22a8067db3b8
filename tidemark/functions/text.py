"""String normalisation for asset IDs and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asset_key(asset_id: Column) -> Column:
    """Normalise an asset ID by trimming spaces and lowercasing. Tabs are preserved."""
    return F.lower(F.trim(asset_id))


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters, so 'ab-cd2e' becomes 'Ab-Cd2E'. ``initcap`` only splits on spaces."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalised = F.transform(
        tokens,
        lambda token: F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        ),
    )
    return F.array_join(capitalised, "")
