"""Idempotent batch staging of raw feeds: each row is staged once, even if a batch is replayed."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.concurrency import background, run_concurrently
from tillstar.operators.frames import union_all
from tillstar.quality.feeds import FEEDS, Feed, FeedFrames
from tillstar.quality.quarantine import sort_out
from tillstar.staging.area import StagingArea
from tillstar.storage import files
from tillstar.storage.scratch import materialize
from tillstar.storage.tables import Load


class ChangedBatchError(Exception):
    """Raised when previously staged rows are redelivered with the same IDs but different data."""


class BatchStore:
    """Reads and validates the feeds once, and materializes them partitioned by batch.

    A batch is identified by its ID and a fingerprint of its rows. Replaying an unchanged batch adds
    nothing. If a batch has grown, only its new rows are staged.
    """

    def __init__(self, staging: StagingArea, raw_dfs: FeedFrames):
        def validate_feed(feed: Feed) -> DataFrame:
            df = raw_dfs[feed.entity]
            digest = F.xxhash64(F.lit(feed.entity), "*", *map(F.isnull, feed.names))
            return materialize(
                feed.judge(df.withColumn("digest", digest)), split_by=["batch_id"]
            )

        feeds = [feed for feed in FEEDS if feed.entity in raw_dfs]
        validated_dfs = run_concurrently(
            staging.spark, *(partial(validate_feed, feed) for feed in feeds)
        )
        self._staging = staging
        self._judged = {
            feed.entity: df for feed, df in zip(feeds, validated_dfs, strict=True)
        }
        self._fingerprints = _fingerprints(self._judged)
        self.ids = sorted(self._fingerprints)

    def stage_in_turn(self) -> Iterator[int]:
        """Stage batches in order, yielding each batch ID so that the caller can load it.

        The next batch is written in the background, but is not marked pending until the caller
        advances the iterator.
        """
        with background(self._staging.spark) as submit:
            future = None
            for batch_id, next_batch_id in pairwise([*self.ids, None]):
                self._staging.mark_pending(
                    future.result() if future else self._write(batch_id)
                )
                future = (
                    None
                    if next_batch_id is None
                    else submit(self._write, next_batch_id)
                )
                yield batch_id

    def _write(self, batch_id: int) -> Load:
        staging = self._staging
        fingerprint = self._fingerprints[batch_id]
        delivery, in_batch = Load(f"batch-{batch_id}"), F.col("batch_id") == batch_id
        batch_dfs = {entity: df.filter(in_batch) for entity, df in self._judged.items()}
        fingerprint_path = files.join(staging.path, "fingerprints", delivery.name)
        first_fingerprint = files.load_or_compute_json(
            staging.spark, fingerprint_path, lambda: fingerprint
        )
        if first_fingerprint != fingerprint:
            prior_deliveries = {
                name: name.removeprefix(delivery.name).removeprefix("-")
                or first_fingerprint
                for name in staging.deliveries()
                if f"{name}-".startswith(f"{delivery.name}-")
            }
            batch_dfs, delivery = self._remainder(
                batch_id, batch_dfs, prior_deliveries
            ), delivery.part(fingerprint)
        results = {entity: sort_out(df, entity) for entity, df in batch_dfs.items()}
        valid_dfs = {entity: result.passed for entity, result in results.items()}
        staging.write(
            valid_dfs, delivery, union_all(result.failed for result in results.values())
        )
        return delivery

    def _remainder(
        self, batch_id: int, batch_dfs: FeedFrames, prior_deliveries: dict[str, str]
    ) -> FeedFrames:
        """Return the rows that are not in `prior_deliveries`, a map of name to fingerprint.

        Raises `ChangedBatchError` if the previously seen rows match none of those fingerprints.
        """
        quarantined_df = self._staging.quarantine.read_loads(prior_deliveries)

        def join_existing(how: str) -> FeedFrames:
            return {
                entity: df.join(get_existing_ids(entity), "row_id", how)
                for entity, df in batch_dfs.items()
            }

        def get_existing_ids(entity: str) -> DataFrame:
            staged_df = (
                self._staging.tables[entity]
                .read_loads(prior_deliveries)
                .select("row_id")
            )
            return staged_df.union(
                quarantined_df.filter(F.col("entity") == entity).select("row_id")
            )

        if not set(_fingerprints(join_existing("semi")).values()) <= set(
            prior_deliveries.values()
        ):
            raise ChangedBatchError(
                f"batch {batch_id} differs from what was staged under that id"
            )
        return join_existing("anti")


def _fingerprints(validated_dfs: FeedFrames) -> dict[int, str]:
    """Return each batch's fingerprint, made up of its row count and checksum.

    There is one batch per scheduled run, so the result is small enough to collect.
    """
    digests_df = union_all(
        df.select("batch_id", "digest") for df in validated_dfs.values()
    )
    checksums_df = digests_df.groupBy("batch_id").agg(
        F.count("*"), F.hex(F.bit_xor("digest"))
    )
    return {
        batch_id: f"{count}_{checksum}"
        for batch_id, count, checksum in checksums_df.collect()
    }
