"""Reproducible assignment of users to the test or control arm.

An experiment splits one audience. Its salt is either an explicit integer or the UTC midnight of its reshuffle day
in epoch nanoseconds, so a reshuffle re-draws every user. A user's score is the XXH32 hash of the SHA-1 of the raw
device id followed by the salt, scaled to [0, 1]; the user is in control when the score is at most the experiment's
control share. Ids are hashed exactly as given, so letter case changes the arm.

All of this is column arithmetic over the users table; the experiments table is a handful of rows and is joined by
broadcast after its size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlens.config import CONTROL_LABEL, TEST_LABEL
from liftlens.functions.hashing import with_assignment_score
from liftlens.operators.ingest import is_mark

#: Experiments tables are configuration; above this size they are joined by shuffle instead of broadcast.
MAX_BROADCAST_EXPERIMENTS = 100_000

_NANOS_PER_DAY = 86_400 * 1_000_000_000


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_EXPERIMENTS else df


def experiment_salts(experiments: DataFrame) -> DataFrame:
    """Each experiment with ``valid`` and ``salt_used``: exactly one of salt and reshuffle date, share in [0, 1]."""
    one_source = F.col("salt").isNotNull() != F.col("reshuffle_date").isNotNull()
    share_ok = F.col("control_share").between(0.0, 1.0)
    valid = F.coalesce(one_source & share_ok, F.lit(False))
    from_date = F.unix_date(F.col("reshuffle_date")).cast("long") * F.lit(_NANOS_PER_DAY)
    salt_used = F.when(valid, F.coalesce(F.col("salt"), from_date))
    return experiments.select(
        "experiment", "audience", "control_share", valid.alias("valid"), salt_used.alias("salt_used")
    )


def experiment_errors(experiments: DataFrame) -> DataFrame:
    """Experiments that cannot assign anyone, with the reason."""
    both = F.col("salt").isNotNull() & F.col("reshuffle_date").isNotNull()
    neither = F.col("salt").isNull() & F.col("reshuffle_date").isNull()
    reason = (
        F.when(both, F.lit("both salt and reshuffle_date"))
        .when(neither, F.lit("neither salt nor reshuffle_date"))
        .when(~F.coalesce(F.col("control_share").between(0.0, 1.0), F.lit(False)), F.lit("control_share outside [0, 1]"))
    )
    return experiments.select("experiment", "audience", reason.alias("reason")).where(F.col("reason").isNotNull())


def assignment_scores(requests: DataFrame, experiments: DataFrame) -> DataFrame:
    """One row per request with a user id and a valid experiment: its salt and score."""
    salts = experiment_salts(experiments).where(F.col("valid")).select("experiment", "salt_used")
    scored = requests.where(F.col("user_id").isNotNull()).join(_small(salts), "experiment")
    return with_assignment_score(scored, "user_id", "salt_used").select(
        "request_id", "experiment", "user_id", "salt_used", "score"
    )


def arm_of(score: Column, control_share: Column) -> Column:
    """'control' if the score is at most the share (a tie is control), else 'test'."""
    return F.when(score <= control_share, F.lit(CONTROL_LABEL)).otherwise(F.lit(TEST_LABEL))


def assign_arms(requests: DataFrame, experiments: DataFrame) -> DataFrame:
    """Arm and score of every assignable request."""
    scores = assignment_scores(requests, experiments)
    shares = _small(experiments.select("experiment", "control_share"))
    return scores.join(shares, "experiment").select(
        "request_id", "experiment", "user_id", "score", arm_of(F.col("score"), F.col("control_share")).alias("arm")
    )


def unassignable_requests(requests: DataFrame, experiments: DataFrame) -> DataFrame:
    """Requests that get no arm, with the reason: no id, an unknown experiment, or an invalid one."""
    salts = experiment_salts(experiments).select("experiment", "valid")
    joined = requests.join(_small(salts), "experiment", "left")
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("null user_id"))
        .when(F.col("valid").isNull(), F.lit("unknown experiment"))
        .when(~F.col("valid"), F.lit("invalid experiment"))
    )
    return joined.select("request_id", "experiment", "user_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def current_experiments(experiments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per audience, the valid date-salted experiment with the latest reshuffle day on or before ``as_of``."""
    salts = experiment_salts(experiments)
    dated = experiments.select("experiment", "reshuffle_date").join(salts, "experiment")
    eligible = dated.where(
        F.col("valid") & F.col("reshuffle_date").isNotNull() & (F.col("reshuffle_date") <= F.lit(as_of))
    )
    latest = eligible.groupBy("audience").agg(
        F.max_by(
            F.struct("experiment", "control_share", "salt_used"),
            F.struct(F.col("reshuffle_date"), F.col("experiment")),
        ).alias("e")
    )
    return latest.select(
        "audience",
        F.col("e.experiment").alias("experiment"),
        F.col("e.control_share").alias("control_share"),
        F.col("e.salt_used").alias("salt_used"),
    )


def earliest_arm_per_audience(curated_marks: DataFrame) -> DataFrame:
    """Per (audience, user_id) with a mark row: the arm of the earliest mark there, test first on a tie."""
    code = F.col("ts") * F.lit(2) + F.when(F.col("is_test"), F.lit(0)).otherwise(F.lit(1))
    return (
        curated_marks.where(is_mark())
        .groupBy("audience", "user_id")
        .agg(F.min(code).alias("__code"))
        .select(
            "audience",
            "user_id",
            (F.pmod(F.col("__code"), F.lit(2)) == 0).alias("is_test"),
        )
    )


def assignment_audit(curated_marks: DataFrame, experiments: DataFrame, as_of: dt.date) -> DataFrame:
    """Users per (audience, exported arm, expected arm) under each audience's current experiment."""
    users = earliest_arm_per_audience(curated_marks)
    current = current_experiments(experiments, as_of)
    joined = users.join(_small(current), "audience")
    scored = with_assignment_score(joined, "user_id", "salt_used")
    return (
        scored.select(
            "audience",
            F.when(F.col("is_test"), F.lit(TEST_LABEL)).otherwise(F.lit(CONTROL_LABEL)).alias("exported_arm"),
            arm_of(F.col("score"), F.col("control_share")).alias("expected_arm"),
        )
        .groupBy("audience", "exported_arm", "expected_arm")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def observed_control_share(clean_marks: DataFrame, experiments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per audience: users, control users (by earliest mark there), their share, and the configured share."""
    users = earliest_arm_per_audience(clean_marks)
    per_audience = users.groupBy("audience").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(~F.col("is_test")).alias("control_users")
    )
    current = current_experiments(experiments, as_of).select("audience", F.col("control_share").alias("configured_share"))
    return per_audience.join(_small(current), "audience", "left").select(
        "audience",
        "users",
        "control_users",
        (F.col("control_users") / F.col("users")).alias("observed_share"),
        "configured_share",
    )


def control_share_sweep(requests: DataFrame, experiments: DataFrame, shares: list[float]) -> DataFrame:
    """Per valid experiment with requests and per share: distinct requested ids, and those with score <= share."""
    scores = assignment_scores(requests, experiments).select("experiment", "user_id", "score").distinct()
    aggs = [F.count(F.lit(1)).alias("users")]
    aggs += [F.count_if(F.col("score") <= F.lit(s)).alias(f"__s{i}") for i, s in enumerate(shares)]
    per_exp = scores.groupBy("experiment").agg(*aggs)
    pairs = F.explode(
        F.array(*(F.struct(F.lit(s).alias("share"), F.col(f"__s{i}").alias("control_users")) for i, s in enumerate(shares)))
    ).alias("__p")
    return per_exp.select("experiment", "users", pairs).select(
        "experiment", F.col("__p.share").alias("share"), "users", F.col("__p.control_users").alias("control_users")
    )


def reshuffle_arm_changes(requests: DataFrame, experiments: DataFrame) -> DataFrame:
    """Users by (arm under experiment a, arm under experiment b) for every pair of valid experiments of an audience.

    The pairs come from the small experiments table; they reach every user as one array value of a scalar
    subquery, so each user row meets each pair once without a join.
    """
    salts = experiment_salts(experiments).where(F.col("valid"))
    a = salts.alias("a")
    b = salts.alias("b")
    pairs = a.join(b, (F.col("a.audience") == F.col("b.audience")) & (F.col("a.experiment") < F.col("b.experiment")))
    pair_struct = F.struct(
        F.col("a.audience").alias("audience"),
        F.col("a.experiment").alias("experiment_a"),
        F.col("a.salt_used").alias("salt_a"),
        F.col("a.control_share").alias("share_a"),
        F.col("b.experiment").alias("experiment_b"),
        F.col("b.salt_used").alias("salt_b"),
        F.col("b.control_share").alias("share_b"),
    )
    pair_list = pairs.agg(F.collect_list(pair_struct)).scalar()
    users = requests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    per_pair = users.select("user_id", F.explode(pair_list).alias("p")).select("user_id", "p.*")
    scored = with_assignment_score(per_pair, "user_id", "salt_a", "score_a")
    scored = with_assignment_score(scored, "user_id", "salt_b", "score_b")
    return (
        scored.select(
            "audience",
            "experiment_a",
            "experiment_b",
            arm_of(F.col("score_a"), F.col("share_a")).alias("arm_a"),
            arm_of(F.col("score_b"), F.col("share_b")).alias("arm_b"),
        )
        .groupBy("audience", "experiment_a", "experiment_b", "arm_a", "arm_b")
        .agg(F.count(F.lit(1)).alias("users"))
    )
