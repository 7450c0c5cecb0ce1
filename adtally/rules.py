"""Business rules and naming conventions used to build the marts."""

from dataclasses import dataclass

# Placeholder for a label that is missing or has no match in a lookup table.
NO_DATA = "no data"

# Sales channels: devices sold directly, and devices sold through partners.
DIRECT_CHANNEL = "b2c"
PARTNER_CHANNEL = "b2b2c"

# The audience metric that counts distinct users at each time grain.
AUDIENCE_METRICS = {"day": "dau", "week": "wau", "month": "mau"}


@dataclass(frozen=True)
class Rules:
    """Business rule configuration. String values must match the source systems exactly.

    Attributes:
        logged_model: Device model whose request log also includes the requests of ``hidden_model``.
        hidden_model: Device model that is allocated a share of the requests in that log.
        hidden_model_group: Surface group assigned to the requests reallocated to ``hidden_model``.
        split_metric: Audience metric used to split the shared log.
        partner_models: Device models in the partner channel.
        completed_view_measure: Billing measure that charges per completed view.
        shared_formats: Display formats whose net revenue is shared with app developers.
        shared_platform_share: Fraction of that revenue retained by the platform.
        commercial_source: Income source of standard paid campaigns.
        special_source: Income source of paid special projects.
        merge_split_rows: Merge reallocated requests with those that ``hidden_model`` logged itself. Otherwise
            both rows join to the same delivery, and the traffic mart double-counts it.
        seller_share_by_measure: Compute the seller's share per billing measure. Otherwise the seller payout
            across all measures is divided by the gross of one, which overstates the share.
        gate_seller_forecast: Exclude self-promotion from the seller payout forecast.
    """

    logged_model: str = "Model X"
    hidden_model: str = "Model X02"
    hidden_model_group: str = "Devices"
    split_metric: str = "dau"
    partner_models: tuple[str, ...] = ("Model X02",)
    completed_view_measure: str = "100% досмотр"
    shared_formats: tuple[str, ...] = ("Rewarded Video", "Fullscreen(COM)")
    shared_platform_share: float = 0.2
    commercial_source: str = "Com"
    special_source: str = "Special projects"
    merge_split_rows: bool = False
    seller_share_by_measure: bool = False
    gate_seller_forecast: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.shared_platform_share <= 1:
            raise ValueError(
                f"shared_platform_share must lie from 0 to 1, not {self.shared_platform_share}"
            )
        if self.logged_model == self.hidden_model:
            raise ValueError("logged_model and hidden_model must differ")

    @property
    def split_models(self) -> tuple[str, str]:
        """The two device models that share one request log."""
        return self.logged_model, self.hidden_model

    @property
    def paid_sources(self) -> tuple[str, str]:
        """The income sources that advertisers pay for; all others are self-promotion."""
        return self.commercial_source, self.special_source


DEFAULT_RULES = Rules()
