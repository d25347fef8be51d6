"""A bucketed, sorted index of the latest parsed answer per identity, so that checks need not rescan the log."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.functions.identity import is_valid_identity
from roadworthy.functions.sql import literal, names
from roadworthy.operators.frames import aggregate, with_exprs, get_shuffle_partitions
from roadworthy.operators.responses import RESPONSE_ORDER, get_latest_answers
from roadworthy.policy import STANDARD_POLICY, Policy
from roadworthy.sources.workspace import (
    find_paths,
    qualify_path,
    move_to_backup,
    write_marker,
)

# The length prefix prevents key collisions between different (nric, birth) pairs that concatenate to the same string.
_IDENTITY_KEY_EXPR = "length(nric) || ':' || nric || birth"
_SCHEMA = """identity string, answer struct<fetched_at: timestamp, response_id: bigint, outcome: string,
    licences: array<struct<licence_type: string, licence_status: string, expiry: string>>>"""


class AnswerIndex:
    """A bucketed table in the session catalog, with one ``answer_index/table_version=N`` folder per version.

    A version is committed once its marker file exists. The marker also records the bucket count, so any session can
    register the table again without a metastore. The first version's bucket count is the number of shuffle
    partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._path = qualify_path(spark, f"{folder}/answer_index")

    def add(self, responses: DataFrame, version: int) -> None:
        """Upsert responses, which may be late or duplicated, as a new version. No-op if this or a later version exists.

        Only the incoming responses are shuffled and parsed. The previous version is merged with them bucket by bucket.
        """
        last_version, num_buckets = self._last_version()
        if version <= last_version:
            return
        num_buckets = num_buckets or get_shuffle_partitions(responses)
        answer_expr = f"struct({names(RESPONSE_ORDER)}, outcome, licences) AS answer"
        answers = (
            get_latest_answers(responses)
            .selectExpr(f"{_IDENTITY_KEY_EXPR} AS identity", answer_expr)
            .repartition(num_buckets, "identity")
        )
        if last_version >= 0:
            stored_df = responses.sparkSession.table(
                self._declared(last_version, num_buckets)
            ).toDF("identity", "stored")
            order_keys = {
                side: f"struct({side}.fetched_at, {side}.response_id)"
                for side in ("answer", "stored")
            }
            latest_answer_expr = f"IF(stored IS NULL OR {order_keys['answer']} > {order_keys['stored']}, answer, stored) AS answer"
            answers = stored_df.join(answers, "identity", "full").selectExpr(
                "identity", latest_answer_expr
            )
        version_path = f"{self._path}/table_version={version}"
        move_to_backup(self._spark, version_path)
        answers.write.insertInto(self._declared(version, num_buckets))
        write_marker(self._spark, f"{version_path}/_BUCKETS_{num_buckets}")

    def read(self) -> DataFrame:
        """Read the latest committed version: each ``identity`` as a string key, with its ``answer``."""
        last_version, num_buckets = self._last_version()
        if last_version < 0:
            raise FileNotFoundError(f"No answers have been indexed in {self._path}")
        return self._spark.table(self._declared(last_version, num_buckets))

    def attach_to(
        self, roster: DataFrame, policy: Policy = STANDARD_POLICY
    ) -> DataFrame:
        """Join indexed answers to the roster like ``join_answers``, using a bucketed join that shuffles only the roster.

        Spark cannot split a hot key in a bucketed join, so identities with more than one bucket's share of the roster
        get their answers through a broadcast join. There are always fewer such identities than buckets. Their rows,
        and rows that are not looked up, use ``row_id`` as the key in the bucketed join to avoid skew.
        """
        index_df, (_, num_buckets) = self.read(), self._last_version()
        validated_df = with_exprs(
            roster,
            identity_valid=is_valid_identity() if policy.validates_identity else "true",
        )
        keyed_df = with_exprs(
            validated_df, _identity=f"IF(identity_valid, {_IDENTITY_KEY_EXPR}, NULL)"
        )
        key_counts = aggregate(
            keyed_df.filter("_identity IS NOT NULL"), ["_identity"], size="count(*)"
        )
        hot_key_counts = key_counts.filter(
            F.col("size") * num_buckets > roster.selectExpr("count(*)").scalar()
        )
        hot_keys = [identity for identity, _ in hot_key_counts.collect()]

        non_hot_key = F.when(~F.col("_identity").isin(hot_keys), F.col("_identity"))
        salted_df = keyed_df.withColumn(
            "_route", F.coalesce(non_hot_key, F.col("row_id").cast("string"))
        )
        bucketed_answers = index_df.toDF("_route", "_usual").hint("merge")
        hot_answers = F.broadcast(
            index_df.filter(F.col("identity").isin(hot_keys)).toDF(
                "_identity", "_frequent"
            )
        )
        joined_df = salted_df.join(bucketed_answers, "_route", "left").join(
            hot_answers, "_identity", "left"
        )
        result_df = with_exprs(joined_df, _answer="coalesce(_usual, _frequent)")
        return result_df.selectExpr(
            "* EXCEPT (_identity, _route, _usual, _frequent, _answer)", "_answer.*"
        )

    def _last_version(self) -> tuple[int, int]:
        """Return the latest committed version and its bucket count, or ``(-1, 0)`` if there is none."""
        markers = (
            path.rsplit("=")[-1]
            for path in find_paths(
                self._spark, self._path, "table_version=*/_BUCKETS_*"
            )
        )
        return max(
            (tuple(map(int, marker.split("/_BUCKETS_"))) for marker in markers),
            default=(-1, 0),
        )

    def _declared(self, version: int, num_buckets: int) -> str:
        """Register the version in the catalog and return its table name. It is external, so dropping it keeps the data."""
        table_name = f"latest_answers_{sha256(self._path.encode()).hexdigest()[:16]}_{version}_{num_buckets}"
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({_SCHEMA}) USING parquet
            CLUSTERED BY (identity) SORTED BY (identity) INTO {num_buckets} BUCKETS
            LOCATION {literal(f"{self._path}/table_version={version}")}"""
        )
        return table_name
