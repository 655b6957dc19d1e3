"""Registrations and contest entries applied as they arrive.

Each micro-batch sees only the registry and entry counts written by earlier
batches, and writes its outcomes and its additions under its own batch id. A
request already answered by an earlier batch is not answered again: answered ids are kept by the time of the
request, and a batch looks up only the times of its own requests. A request
that arrives late, however old, is answered after those that came before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from guildledger.config import ServerConfig
from guildledger.functions.columns import MICROS_PER_HOUR
from guildledger.operators import registry as reg
from guildledger.streaming.state import BatchSnapshots, BucketedState


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


class AnsweredRequests:
    """Ids of answered requests, in buckets by the time of the request.

    A request delivered again has the same time, so a batch reads and rewrites only the buckets that its
    own requests fall into, however long the stream has run.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_hours: int):
        self.width = bucket_hours * MICROS_PER_HOUR
        self.ids = BucketedState(spark, folder)

    def _bucket(self) -> Column:
        return F.coalesce(F.floor(F.unix_micros("created_at") / F.lit(self.width)), F.lit(-1)).cast("long").alias("bucket")

    def unanswered(self, batch_id: int, requests: DataFrame) -> DataFrame:
        """The requests that no batch before ``batch_id`` has answered; from now on they count as answered."""
        asked = requests.select("interaction_id", self._bucket()).distinct()
        buckets = sorted(row["bucket"] for row in asked.select("bucket").distinct().collect())
        before = self.ids.read_before(batch_id, buckets)
        if before is None:
            self.ids.write(batch_id, asked, buckets)
            return requests
        known = before.select("interaction_id", "bucket")
        self.ids.write(batch_id, known.union(asked).distinct(), buckets)
        return requests.join(known.select("interaction_id"), "interaction_id", "left_anti")


class RegistryStream:
    """Applies wallet registrations to the stored registry, batch by batch."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        accounts: DataFrame,
        server: ServerConfig = ServerConfig(),
        bucket_hours: int = 24,
    ):
        self.spark = spark
        self.server = server
        self.accounts = accounts.select("account_id", "name", "user_id", "registered_at", "seq")
        self.added = BatchSnapshots(spark, f"{state_dir}/added")
        self.output = BatchSnapshots(spark, f"{state_dir}/outcomes")
        self.answered = AnsweredRequests(spark, f"{state_dir}/answered", bucket_hours)

    def registry_before(self, batch_id: int) -> DataFrame:
        added = self.added.all_before(batch_id)
        if added is None:
            return self.accounts
        return self.accounts.unionByName(
            added.select("account_id", "name", "user_id", "registered_at", "seq")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = self.answered.unanswered(batch_id, batch.where(F.col("command") == "assignrole"))
        outcomes = self.output.write(
            batch_id, reg.register_accounts(requests, self.registry_before(batch_id), self.server)
        )
        # Added wallets are new to the registry, so their seq only needs to be unique.
        added = (
            outcomes.where(F.col("outcome") == "added")
            .select("interaction_id")
            .join(reg.registration_requests(requests), "interaction_id")
            .select(
                "account_id",
                F.col("user_name").alias("name"),
                "user_id",
                F.col("created_at").alias("registered_at"),
                F.col("interaction_id").alias("seq"),
            )
        )
        self.added.write(batch_id, added)

    def start(self, interactions: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(interactions, self.process, checkpoint, trigger)

    def results(self) -> DataFrame:
        out = self.output.read_all()
        if out is None:
            return self.spark.createDataFrame(
                [], "interaction_id long, user_id long, account_id string, outcome string"
            )
        return out.select("interaction_id", "user_id", "account_id", "outcome")


class EntryStream:
    """Applies contest submissions with each name's quota carried across batches."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        members: DataFrame,
        server: ServerConfig = ServerConfig(),
        bucket_hours: int = 24,
    ):
        self.spark = spark
        self.server = server
        self.members = members
        self.output = BatchSnapshots(spark, f"{state_dir}/entries")
        self.counts = BatchSnapshots(spark, f"{state_dir}/counts")
        self.answered = AnsweredRequests(spark, f"{state_dir}/answered", bucket_hours)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        submitted = self.answered.unanswered(batch_id, batch.where(F.col("command") == "submitmortal"))
        requests = reg.entry_requests(submitted, self.members, self.server)
        prior = self.counts.latest_before(batch_id)
        decided = self.output.write(
            batch_id, reg.enforce_entry_quota(requests, 2, prior)
        )
        now = decided.where("accepted").groupBy("user_name").agg(F.count(F.lit(1)).alias("_n"))
        if prior is None:
            merged = now.select("user_name", F.col("_n").alias("accepted"))
        else:
            merged = prior.join(now, "user_name", "full").select(
                "user_name",
                (F.coalesce("accepted", F.lit(0)) + F.coalesce("_n", F.lit(0))).alias("accepted"),
            )
        self.counts.write(batch_id, merged)

    def start(self, interactions: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return _start(interactions, self.process, checkpoint, trigger)

    def results(self) -> DataFrame:
        out = self.output.read_all()
        if out is None:
            return self.spark.createDataFrame([], "interaction_id long, user_name string, accepted boolean")
        return out.select("interaction_id", "user_name", "accepted")
