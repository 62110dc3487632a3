"""Fields of user profiles: ``name=...;tier=...;city=...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def profile_field(profile: Column, name: str) -> Column:
    """The text after ``name=`` in the first ``;``-separated field that starts so; null where there is none."""
    mark = f"{name}="
    field = F.get(F.filter(F.split(profile, ";"), lambda f: f.startswith(mark)), F.lit(0))
    return F.substr(field, F.lit(len(mark) + 1))
