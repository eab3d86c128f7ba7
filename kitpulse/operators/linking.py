"""Linking people to the devices and accounts on loan to them.

The roster lists invited people with their loan dates and air-sensor units; the
pseudonym key and the account table give each person's wearable token; the
tracker key turns a tracker's QR code into its IMEI. All keys are text and are
compared exactly: no trimming, and a null key never matches.

These tables hold one row per person or unit, so they stay small next to the
file listings; joins against them are planned by adaptive execution from
measured sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitpulse.functions.dates import parse_day_first

# Participation text meaning "takes part"; compared exactly.
ENROLLED_TEXT = "Ja"
# Device texts that mean "no unit lent".
NO_DEVICE_TEXTS = ("", "nan")

ROSTER_COLUMNS = ["participant_id", "batch_name", "name", "email", "package_sent", "package_returned"]

KEYLIST_COLUMNS = [
    "participant_id",
    "name",
    "email",
    "package_sent",
    "package_returned",
    "imei_dynamic",
    "short_code_dynamic",
    "imei_static",
    "short_code_static",
    "qr_code",
    "gps_imei",
    "token",
]

ASSIGNMENT_COLUMNS = [
    "participant_id",
    "email",
    "sensor_type",
    "device_id",
    "short_code",
    "family",
    "sent_at",
    "returned_at",
    "loan_end",
]


@dataclass(frozen=True)
class Role:
    """One kind of lent unit: where the key list keeps it and which store family it writes to."""

    sensor_type: str
    device_column: str
    code_column: str
    family: str


# The lent units of a kit: static and dynamic air sensors write to the air
# family, the GPS tracker to the track family.
ROLES = (
    Role("static", "imei_static", "short_code_static", "air"),
    Role("dynamic", "imei_dynamic", "short_code_dynamic", "air"),
    Role("gps", "gps_imei", "qr_code", "track"),
)


def filter_enrolled(roster: DataFrame, column: str = "enrolled", value: str = ENROLLED_TEXT) -> DataFrame:
    """Rows whose participation text is exactly ``value``; case and blanks matter, null fails."""
    return roster.where(F.col(column) == F.lit(value))


def roster_enrolled(roster: DataFrame) -> DataFrame:
    """Enrolled roster rows, repeats kept, identifying columns unchanged."""
    return filter_enrolled(roster).select(*ROSTER_COLUMNS)


def parse_loan_dates(roster: DataFrame) -> DataFrame:
    """Distinct loan-date texts per person with their parsed local timestamps."""
    return (
        roster.select("participant_id", "package_sent", "package_returned")
        .distinct()
        .withColumn("sent_parsed", parse_day_first("package_sent"))
        .withColumn("returned_parsed", parse_day_first("package_returned"))
    )


def token_links(wearable_accounts: DataFrame, pseudonym_keys: DataFrame) -> DataFrame:
    """(aid, access_token) per pseudonym row; a pseudonym without an account keeps a null token."""
    p = pseudonym_keys.select("random_nr", "aid")
    a = wearable_accounts.select("random_nr", "access_token")
    return p.join(a, "random_nr", "left").select("aid", "access_token")


def tracker_imei_lookup(roster: DataFrame, tracker_keys: DataFrame) -> DataFrame:
    """Each enrolled person's tracker QR code resolved to tracker IMEIs, one row per match."""
    codes = filter_enrolled(roster).where(F.col("gps_qr").isNotNull()).select("participant_id", "gps_qr").distinct()
    trackers = tracker_keys.select("qr_code", "imei")
    return codes.join(trackers, codes["gps_qr"] == trackers["qr_code"], "left").select(
        "participant_id", "gps_qr", "qr_code", "imei"
    )


def keylist_with_batch(
    roster: DataFrame,
    wearable_accounts: DataFrame,
    pseudonym_keys: DataFrame,
    tracker_keys: DataFrame,
    measurement_weeks: DataFrame,
) -> DataFrame:
    """The key list with each row's ``batch_name``: what every later job reads.

    Enrolled rows get their batch's sending date as ``package_sent``; tokens
    come from pseudonym key and accounts; exact repeats are dropped before the
    tracker join, which may fan out again.
    """
    weeks = measurement_weeks.select(
        "batch_name", F.date_format("sending_date", "yyyy-MM-dd").alias("batch_sending_date")
    )
    people = (
        filter_enrolled(roster)
        .join(weeks, "batch_name", "left")
        .withColumn("package_sent", F.col("batch_sending_date"))
        .drop("batch_sending_date", "enrolled")
    )
    tokens = token_links(wearable_accounts, pseudonym_keys).withColumnRenamed("access_token", "token")
    linked = people.join(tokens, people["participant_id"] == tokens["aid"], "left").drop("aid").distinct()
    trackers = tracker_keys.select("qr_code", F.col("imei").alias("gps_imei"))
    with_tracker = linked.join(trackers, linked["gps_qr"] == trackers["qr_code"], "left")
    return with_tracker.select("batch_name", *KEYLIST_COLUMNS)


def build_keylist(
    roster: DataFrame,
    wearable_accounts: DataFrame,
    pseudonym_keys: DataFrame,
    tracker_keys: DataFrame,
    measurement_weeks: DataFrame,
) -> DataFrame:
    """The batch key list: enrolled people with token and tracker IMEI, 12 text columns."""
    return keylist_with_batch(roster, wearable_accounts, pseudonym_keys, tracker_keys, measurement_weeks).select(
        *KEYLIST_COLUMNS
    )


def present_device(column: str) -> F.Column:
    """True when a device text names a unit: not null, not '' and not 'nan'."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(*NO_DEVICE_TEXTS)


def with_loan_interval(people: DataFrame, measurement_weeks: DataFrame) -> DataFrame:
    """Key-list rows with ``sent_at``, ``returned_at`` and ``loan_end``; open loans end at the report moment."""
    weeks = measurement_weeks.select(
        "batch_name",
        F.col("sending_date").cast("timestamp_ntz").alias("sent_at"),
        F.col("report_as_of").cast("timestamp_ntz").alias("report_as_of"),
    )
    return (
        people.join(weeks, "batch_name", "left")
        .withColumn("returned_at", parse_day_first("package_returned"))
        .withColumn("loan_end", F.coalesce("returned_at", "report_as_of"))
    )


def device_assignments_with_batch(keylist: DataFrame, measurement_weeks: DataFrame) -> DataFrame:
    """One loan row per person, role and unit, with its batch; intervals closed at the report moment.

    ``keylist`` must carry ``batch_name`` (see :func:`keylist_with_batch`).
    The roles are unpivoted in one pass with ``inline``.
    """
    roles = F.array(
        *[
            F.struct(
                F.lit(r.sensor_type).alias("sensor_type"),
                F.col(r.device_column).alias("device_id"),
                F.col(r.code_column).alias("short_code"),
                F.lit(r.family).alias("family"),
                present_device(r.device_column).alias("lent"),
            )
            for r in ROLES
        ]
    )
    lent = keylist.select("batch_name", "participant_id", "email", "package_returned", F.inline(roles)).where("lent")
    units = with_loan_interval(lent, measurement_weeks)
    return units.select("batch_name", *ASSIGNMENT_COLUMNS).distinct()


def device_assignments(keylist: DataFrame, measurement_weeks: DataFrame) -> DataFrame:
    """Distinct loan rows per person, role and unit (see :func:`device_assignments_with_batch`)."""
    return device_assignments_with_batch(keylist, measurement_weeks).select(*ASSIGNMENT_COLUMNS).distinct()


def batch_bounds(assignments_with_batch: DataFrame) -> DataFrame:
    """Per batch: earliest sending, latest loan end, assignment and participant counts."""
    return assignments_with_batch.groupBy("batch_name").agg(
        F.min("sent_at").alias("first_sent"),
        F.max("loan_end").alias("last_end"),
        F.count(F.lit(1)).alias("assignments"),
        F.count_distinct("participant_id").alias("participants"),
    )
