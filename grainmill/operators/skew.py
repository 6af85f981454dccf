"""A salted join that distributes each hot key across tasks in proportion to its row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 50_000
MAX_HOT_KEYS = 100_000


def n_rows() -> Column:
    """Return the row count aggregate that `join_skewed` expects in its lookup table."""
    return F.count("*").alias("n_rows")


def join_skewed(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join `rows` to a lookup table with one row per key and the key's approximate frequency in `n_rows`.

    A hot key gets one salt per `ROWS_PER_SALT` rows, and its lookup row is replicated for each salt. Only the
    top `MAX_HOT_KEYS` keys are broadcast for salting; any other key has at most 1 / `MAX_HOT_KEYS` of the rows.
    """
    hot_keys = (
        lookup.filter(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), *join_keys)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, F.ceil(F.col("n_rows") / ROWS_PER_SALT).alias("n_salts"))
    )
    n_salts = F.coalesce("n_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), list(join_keys), "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), n_salts))
    replicated_lookup = add_salt(
        lookup.drop("n_rows"), F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*join_keys, "salt"]).drop("salt")
