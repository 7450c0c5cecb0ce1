"""Labels and classifications derived from the business rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.rules import DIRECT_CHANNEL, NO_DATA, PARTNER_CHANNEL, Rules


def label_or_placeholder(label: Column | str) -> Column:
    """Replace a null label with the placeholder shown on dashboards."""
    return F.coalesce(label, F.lit(NO_DATA))


def fill_missing_labels(*labels: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that fills nulls in the given columns with the placeholder."""
    return {label: label_or_placeholder(label) for label in labels}


def channel(rules: Rules) -> Column:
    """Map ``model`` to its sales channel. Unknown devices default to the direct channel."""
    return F.when(
        F.col("model").isin(*rules.partner_models), PARTNER_CHANNEL
    ).otherwise(DIRECT_CHANNEL)


def platform_share(rules: Rules) -> Column:
    """Return the platform's share of net revenue for the row's ``format``."""
    is_shared_format = F.col("format").isin(*rules.shared_formats)
    return F.when(is_shared_format, float(rules.shared_platform_share)).otherwise(1.0)


def paid_flag(rules: Rules) -> Column:
    """Return 1 if ``income_source`` is a paid source, or 0 for self-promotion and unknown sources."""
    return F.when(F.col("income_source").isin(*rules.paid_sources), 1).otherwise(0)
