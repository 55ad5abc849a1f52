"""Helper for inspecting the physical plan of a DataFrame."""

from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()
