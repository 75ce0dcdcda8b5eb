"""SQL expressions for retention campaign cost and ROI."""

from dataclasses import dataclass

from holdfast.functions.literals import double
from holdfast.functions.numbers import ratio_or_zero


@dataclass(frozen=True)
class Campaign:
    """Cost-benefit model in which each contact has a fixed cost and may retain a churner. Amounts are in dollars."""

    player_value: float = 50.0
    contact_cost: float = 5.0
    success_rate: float = 0.3

    def gain(self, churners: str) -> str:
        """Return the expected value retained by contacting the given number of churners."""
        return f"({churners}) * {double(self.player_value * self.success_rate)}"

    def cost(self, contacts: str) -> str:
        """Return the total cost of the given number of contacts."""
        return f"({contacts}) * {double(self.contact_cost)}"

    def net_value(self, churners: str, contacts: str) -> str:
        """Return the expected gain minus the contact cost."""
        return f"({self.gain(churners)} - {self.cost(contacts)})"

    def figures(self) -> dict[str, str]:
        """Return metrics for contacting all predicted churners, from the confusion counts ``tp``, ``fp`` and ``fn``.

        The opportunity cost of missed churners is reported but not subtracted, since they would also churn without
        a campaign.
        """
        net = self.net_value("tp", "tp + fp")
        return {
            "retention_attempts": "tp + fp",
            "churners_saved": f"tp * {double(self.success_rate)}",
            "value_saved": self.gain("tp"),
            "total_retention_cost": self.cost("tp + fp"),
            "net_value": net,
            "roi_percent": f"{ratio_or_zero(net, self.cost('tp + fp'))} * 100",
            "opportunity_cost": f"fn * {double(self.player_value)}",
            "caught_share": "try_divide(tp, tp + fn)",
        }


DEFAULT_CAMPAIGN = Campaign()
