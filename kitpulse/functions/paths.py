"""Information carried by store paths.

Sensor files are never opened: the folder gives the day, the file name gives
the unit. Export files carry their landing day in a ``yyyy-MM-dd`` folder.
All functions return Column expressions evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landing day written as yyyy-MM-dd anywhere in an export path.
ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A sensor folder day written as yyyy/MM/dd and directly followed by a slash.
FOLDER_DATE_PATTERN = r"[0-9]{4}/[0-9]{2}/[0-9]{2}(?=/)"
# The 15-digit unit IMEI directly before '.txt'; a longer run yields its last 15.
DEVICE_ID_PATTERN = r"[0-9]{15}(?=\.txt)"
# Folder of each sensor family in the store.
FAMILY_FOLDERS = {"air": "AIR UNITS/", "track": "TRACK UNITS/"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_iso_date(path: Column | str) -> Column:
    """First ``yyyy-MM-dd`` in the path that is a real calendar date, else null."""
    candidates = F.regexp_extract_all(_col(path), F.lit(f"({ISO_DATE_PATTERN})"), 1)
    dates = F.transform(candidates, lambda s: F.try_to_date(s, "yyyy-MM-dd"))
    return F.try_element_at(F.filter(dates, lambda d: d.isNotNull()), F.lit(1))


def folder_date_from_path(path: Column | str) -> Column:
    """Date of the first ``yyyy/MM/dd/`` folder; null when absent or impossible."""
    text = F.regexp_substr(_col(path), F.lit(FOLDER_DATE_PATTERN))
    return F.try_to_date(text, "yyyy/MM/dd")


def device_id_from_path(path: Column | str) -> Column:
    """Unit IMEI from a sensor file name, null when the name carries none."""
    return F.regexp_substr(_col(path), F.lit(DEVICE_ID_PATTERN))


def sensor_family(path: Column | str) -> Column:
    """'air' or 'track' by the store folder the file lies under, else null."""
    p = _col(path)
    expr = None
    for family, folder in FAMILY_FOLDERS.items():
        cond = p.contains(folder)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr


def base_name(path: Column | str) -> Column:
    """Last path segment."""
    return F.substring_index(_col(path), "/", -1)
