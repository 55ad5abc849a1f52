"""SQL builders for window clauses."""

from collections.abc import Sequence

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(partition_by: Sequence[str], order_by: Sequence[str], frame: str = "") -> str:
    """Build the OVER clause for an ordered window."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"
