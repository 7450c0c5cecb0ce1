"""Detection of lookup and rule changes since a mart was built. Neither has a load date, so checksums are used."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import parse_date
from adtally.operators.joins import union_all
from adtally.rules import Rules
from adtally.sources.inputs import Inputs

_MAPPINGS, _RULES = "mappings", "rules"


def lookup_checksums(
    inputs: Inputs, rules: Rules, dated_lookup: DataFrame, date_col: str
) -> dict[str, str]:
    """Return the rules' ``repr``, one checksum covering both mappings, and one per date in ``dated_lookup``.

    The checksums are independent of row order.
    """
    mappings = union_all([inputs.models, inputs.formats]).withColumn(
        "scope", F.lit(_MAPPINGS)
    )
    scoped = union_all(
        [mappings, dated_lookup.withColumn("scope", F.col(date_col).cast("string"))]
    ).dropna(subset="scope")
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")).cast(
        "string"
    )
    return {
        _RULES: repr(rules),
        **dict(scoped.groupBy("scope").agg(checksum).collect()),
    }


def find_revised_days(
    previous: Mapping[str, str], current: Mapping[str, str]
) -> list[date] | None:
    """Return the dates whose checksums differ, or ``None`` if a mapping or rule changed, which affects all dates."""
    changed = {scope for scope, _ in previous.items() ^ current.items()}
    return (
        None
        if changed & {_MAPPINGS, _RULES}
        else [parse_date(day) for day in sorted(changed)]
    )
