"""Checks on the study's own bookkeeping: roster rows, shared units and tokens.

These jobs find the rows that would silently break the report: unreadable
dates, mistyped IMEIs, unknown codes, people listed twice, units lent to two
people at once and accounts linked to several people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitpulse.functions.dates import parse_day_first
from kitpulse.operators.graph import connected_components
from kitpulse.operators.linking import filter_enrolled
from kitpulse.session import checkpoint_root

IMEI_PATTERN = r"^[0-9]{15}\z"


def roster_validation(roster: DataFrame, tracker_keys: DataFrame, measurement_weeks: DataFrame) -> DataFrame:
    """One row per enrolled roster row and problem found, with the offending text.

    Problems: bad_sent, bad_return, return_before_send, bad_imei, unknown_qr,
    unknown_batch, no_email. Repeated roster rows give repeated output.
    """
    codes = tracker_keys.select(F.col("qr_code").alias("known_qr")).distinct()
    batches = measurement_weeks.select(F.col("batch_name").alias("known_batch")).distinct()
    rows = (
        filter_enrolled(roster)
        .join(codes, F.col("gps_qr") == F.col("known_qr"), "left")
        .join(batches, F.col("batch_name") == F.col("known_batch"), "left")
    )
    sent, back = parse_day_first("package_sent"), parse_day_first("package_returned")

    def bad_imei(c: str) -> F.Column:
        return F.col(c).isNotNull() & ~F.col(c).rlike(IMEI_PATTERN)

    def check(problem: str, value: F.Column, hit: F.Column) -> F.Column:
        return F.struct(F.lit(problem).alias("problem"), value.alias("value"), hit.alias("hit"))

    problems = F.array(
        check("bad_sent", F.col("package_sent"), F.col("package_sent").isNotNull() & sent.isNull()),
        check("bad_return", F.col("package_returned"), F.col("package_returned").isNotNull() & back.isNull()),
        check("return_before_send", F.col("package_returned"), F.coalesce(back < sent, F.lit(False))),
        check(
            "bad_imei",
            F.when(bad_imei("imei_static"), F.col("imei_static")).otherwise(F.col("imei_dynamic")),
            bad_imei("imei_static") | bad_imei("imei_dynamic"),
        ),
        check("unknown_qr", F.col("gps_qr"), F.col("gps_qr").isNotNull() & F.col("known_qr").isNull()),
        check("unknown_batch", F.col("batch_name"), F.col("known_batch").isNull()),
        check("no_email", F.col("email"), F.col("email").isNull() | (F.trim("email") == "")),
    )
    return (
        rows.select("participant_id", "batch_name", F.inline(problems))
        .where("hit")
        .select("participant_id", "batch_name", "problem", "value")
    )


def duplicate_roster_entries(roster: DataFrame) -> DataFrame:
    """Study numbers on more than one roster row: rows, distinct versions and whether they conflict."""
    whole = F.struct(*[F.col(c) for c in roster.columns])
    return (
        roster.groupBy("participant_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("versions"))
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def device_loan_conflicts(assignments: DataFrame) -> DataFrame:
    """Unordered pairs of loans of one unit to two people with overlapping ``[sent_at, loan_end)``.

    A range self-join made equi: each loan is expanded to the days it is
    active and loans meet only on shared (unit, family, day). A pair is emitted
    only on the day its overlap starts, so it appears once without a
    deduplicating shuffle, and a unit lent often never forms all pairs of its loans.
    """
    loans = (
        assignments.select("device_id", "family", "participant_id", "sent_at", "loan_end")
        .where(F.col("sent_at") < F.col("loan_end"))
        .distinct()
    )
    first = F.to_date("sent_at")
    last = F.to_date(F.col("loan_end") - F.expr("INTERVAL 1 MICROSECOND"))
    active = loans.withColumn("day", F.explode(F.sequence(first, last)))
    a, b = active.alias("a"), active.alias("b")
    pairs = a.join(
        b,
        (F.col("a.device_id") == F.col("b.device_id"))
        & (F.col("a.family") == F.col("b.family"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.participant_id") < F.col("b.participant_id"))
        & (F.col("a.sent_at") < F.col("b.loan_end"))
        & (F.col("b.sent_at") < F.col("a.loan_end")),
        "inner",
    )
    start = F.greatest("a.sent_at", "b.sent_at")
    return pairs.where(F.col("a.day") == F.to_date(start)).select(
        F.col("a.device_id").alias("device_id"),
        F.col("a.family").alias("family"),
        F.col("a.participant_id").alias("participant_a"),
        F.col("b.participant_id").alias("participant_b"),
        start.alias("overlap_start"),
        F.least("a.loan_end", "b.loan_end").alias("overlap_end"),
    )


def token_conflicts(keylist: DataFrame) -> DataFrame:
    """Tokens linked to several participants and participants linked to several tokens."""
    pairs = keylist.where(F.col("token").isNotNull()).select("participant_id", "token").distinct()
    by_token = pairs.groupBy("token").agg(F.count(F.lit(1)).alias("linked")).where(F.col("linked") > 1)
    by_person = pairs.groupBy("participant_id").agg(F.count(F.lit(1)).alias("linked")).where(F.col("linked") > 1)
    return by_token.select(F.lit("token").alias("kind"), F.col("token").alias("subject"), "linked").unionByName(
        by_person.select(F.lit("participant").alias("kind"), F.col("participant_id").alias("subject"), "linked")
    )


def shared_links(keylist: DataFrame, assignments: DataFrame) -> DataFrame:
    """Participant-to-link edges of the sharing graph: a lent unit or a wearable token."""
    units = assignments.select(
        "participant_id", F.concat_ws("\u0000", F.lit("unit"), "family", "device_id").alias("link")
    )
    tokens = keylist.where(F.col("token").isNotNull()).select(
        "participant_id", F.concat_ws("\u0000", F.lit("token"), "token").alias("link")
    )
    people = keylist.select("participant_id").where(F.col("participant_id").isNotNull())
    return units.unionByName(tokens).where(F.col("participant_id").isNotNull()).join(people.distinct(), "participant_id").distinct()


def shared_device_components(keylist: DataFrame, assignments: DataFrame) -> DataFrame:
    """Clusters of participants joined by shared units or tokens (components of two or more).

    Connected components of the graph of participants and links. Pairs within a
    link are never formed, so a unit shared by many people costs one row per
    person. A cluster is named by its smallest participant.
    """
    checkpoint_root(keylist.sparkSession)
    edges = shared_links(keylist, assignments).checkpoint()
    found = connected_components(edges.select("participant_id", "link")).withColumnRenamed("node", "participant_id")
    people = found.join(edges.select("participant_id").distinct(), "participant_id", "left_semi")
    sizes = people.groupBy("component").agg(F.min("participant_id").alias("component_id"), F.count(F.lit(1)).alias("size"))
    return people.join(sizes.where("size >= 2"), "component").select("participant_id", "component_id", "size")
