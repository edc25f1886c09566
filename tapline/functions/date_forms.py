"""Days written in different forms, all of two-digit days and months and four-digit years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd-MM-yyyy", "dd/MM/yyyy", "dd.MM.yyyy", "MM/dd/yyyy")


def day_in_form(token: Column, form: str) -> Column:
    """The day that ``token`` names in ``form``; null for any other text and for days that don't exist."""
    shape = form.replace("yyyy", "[0-9]{4}").replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}").replace(".", r"\.")
    return F.when(token.rlike(rf"\A{shape}\z"), F.try_to_date(token, form))
