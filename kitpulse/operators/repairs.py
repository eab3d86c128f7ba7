"""Suggestions for mending the key list: which unit a mistyped IMEI may mean.

A unit that seems silent may have delivered under its real IMEI all along. Texts and
units that a slip connects share a key: the same text without blanks, the same digits
around one position, or the same rounded number. The join is on these keys, some thirty a
unit, so texts are never compared with all units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitpulse.operators.coverage import assignment_days, loan_totals, within_loan
from kitpulse.session import checkpoint_root

BLANK, DIGIT, ROUNDED = "blank", "digit", "rounded"
IMEI_DIGITS = 15
# A number as a spreadsheet shows it when a column is too narrow, such as 3.530100000E+14.
_SCIENTIFIC = r"^([0-9]+)(?:\.([0-9]*))?[eE]\+?([0-9]{1,2})\z"


def _key(slip: str, *parts: Column) -> Column:
    """A key of the texts ``parts``; null if the last one is."""
    return F.when(parts[-1].isNotNull(), F.struct(F.lit(slip).alias("slip"), F.concat_ws(":", *parts).alias("key")))


def _digit_keys(imei: Column) -> Column:
    """The other fourteen digits for each of the fifteen positions."""
    around = [F.concat(F.substring(imei, 1, i), F.substring(imei, i + 2, IMEI_DIGITS)) for i in range(IMEI_DIGITS)]
    return F.array(*[_key(DIGIT, F.lit(i), rest) for i, rest in enumerate(around)])


def listed_keys(text: Column) -> Column:
    """The keys under which units can be found that the listed ``text`` may mean."""
    digits = F.concat(F.regexp_extract(text, _SCIENTIFIC, 1), F.regexp_extract(text, _SCIENTIFIC, 2))
    # Zeros at the end of the text stand for the last written digit, whose unit is ten to this power.
    power = F.regexp_extract(text, _SCIENTIFIC, 3).try_cast("int") - F.length(F.regexp_extract(text, _SCIENTIFIC, 2))
    # Digits behind the point of a whole number must be zeros.
    whole = F.when(power >= 0, digits).when(
        F.substring(digits, F.length(digits) + power + 1, -power).rlike(r"^0+\z"), F.substring(digits, F.lit(1), F.length(digits) + power)
    )
    number = F.regexp_replace(whole, "^0+", "")
    rounded = F.when(text.rlike(_SCIENTIFIC), _key(ROUNDED, F.greatest(power, F.lit(0)), number))
    one_off = F.when(text.rlike(rf"^[0-9]{{{IMEI_DIGITS}}}\z"), _digit_keys(text))
    return F.array_compact(F.concat(F.array(_key(BLANK, text), rounded), F.coalesce(one_off, F.array())))


def unit_keys(imei: Column) -> Column:
    """The keys of a unit: itself, one digit left out, and rounded to every power of ten; a half rounds both ways."""
    keys, twice = [_key(BLANK, imei)], imei.cast("bigint") * 2
    for power in range(IMEI_DIGITS):
        unit = 10**power
        over = (twice + unit) % (2 * unit)
        nearest = ((twice + unit - over) / (2 * unit)).cast("bigint")
        keys += [_key(ROUNDED, F.lit(power), n.cast("string")) for n in (nearest, F.when(over == 0, nearest - 1))]
    return F.concat(F.array_compact(F.array(*keys)), _digit_keys(imei))


def key_repair_suggestions(assignments: DataFrame, day_files: DataFrame) -> DataFrame:
    """Units that delivered unclaimed files during a silent loan and whose IMEI the listed one may be a slip of.

    A unit's files of a day are unclaimed if no loan counts them. One row per participant, role,
    listed text and unit, with the unclaimed files dated within their silent loans of it.
    """
    checkpoint_root(assignments.sparkSession)
    claimed = assignment_days(assignments, day_files).select("family", "device_id", F.col("date").alias("file_date"))
    unclaimed = day_files.join(claimed.distinct(), ["family", "device_id", "file_date"], "left_anti")
    unclaimed = unclaimed.withColumnRenamed("device_id", "candidate").checkpoint()
    loans = loan_totals(assignments, day_files).where("total_files_present = 0")
    loans = loans.select("participant_id", "sensor_type", "device_id", "family", "sent_at", "loan_end").distinct().checkpoint()

    text = F.regexp_replace("device_id", r"^\s+|\s+$", "")
    listed = loans.select("family", "device_id").distinct()
    listed = listed.select("family", "device_id", text.alias("text"), F.inline(listed_keys(text)))
    units = unclaimed.select("family", "candidate").distinct().select("family", "candidate", F.inline(unit_keys(F.col("candidate"))))
    same = (F.col("slip") == DIGIT) & (F.col("text") == F.col("candidate"))
    pairs = listed.join(units, ["family", "slip", "key"]).where(~same).select("family", "device_id", "candidate", "slip").distinct()

    line = ["participant_id", "sensor_type", "device_id", "candidate", "slip"]
    days = loans.join(pairs, ["family", "device_id"]).join(unclaimed, ["family", "candidate"]).where(within_loan(F.col("file_date")))
    return days.select(*line, "file_date", "files").distinct().groupBy(*line).agg(F.sum("files").cast("bigint").alias("unclaimed_files"))
