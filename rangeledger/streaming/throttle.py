"""Rate-limit activation requests per return."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rangeledger.checkpoints import pin
from rangeledger.codes import OK, ActivationCode
from rangeledger.functions.columns import alias_columns
from rangeledger.functions.times import MICROS_PER_SECOND
from rangeledger.operators.holds import with_holders
from rangeledger.operators.lookups import lookup_join
from rangeledger.plans.calls import CALL_ORDER, deduplicate_calls
from rangeledger.settings import SECONDS_BETWEEN_ATTEMPTS
from rangeledger.sources.shards import Shards
from rangeledger.sources.store import Store, Write
from rangeledger.streaming.runner import process_available_batches

VERDICTS_TABLE = "throttle_verdicts"
_REQUEST_COLUMNS = [*CALL_ORDER, "return_id"]


def throttle_requests(requests: DataFrame) -> DataFrame:
    """Reject requests made less than 30 seconds after the return's last accepted one, recorded in ``blocked_by``."""
    claims = requests.selectExpr(
        *_REQUEST_COLUMNS,
        "call_id AS claim",
        "unix_micros(call_ts) AS since",
        f"since + {SECONDS_BETWEEN_ATTEMPTS * MICROS_PER_SECOND} AS until",
    )
    return with_holders(claims, "return_id").selectExpr(
        *_REQUEST_COLUMNS,
        f"IF(holder = call_id, {OK}, {ActivationCode.TOO_SOON}) AS code",
        "nullif(holder, call_id) AS blocked_by",
    )


def _recompute_verdicts(store: Store, batch: DataFrame) -> dict[str, Write]:
    """Evaluate the batch together with the stored requests that may block it or whose verdicts it may change.

    For each return, these are the requests at or after the batch's earliest, plus any accepted just before it.
    """
    candidates = pin(batch)
    shards = Shards.by_id(store, "return_id", candidates)
    if VERDICTS_TABLE in store:
        earliest_times = candidates.groupBy("return_id").agg(
            *alias_columns(earliest="min(call_ts)")
        )
        may_block = f"code = {OK} AND call_ts > earliest - INTERVAL {SECONDS_BETWEEN_ATTEMPTS} SECONDS"
        stored_verdicts = lookup_join(
            shards.read(VERDICTS_TABLE), earliest_times, "return_id", "inner"
        )
        candidates = candidates.unionByName(
            stored_verdicts.where(f"call_ts >= earliest OR {may_block}").select(
                *_REQUEST_COLUMNS
            )
        )
    requests = pin(deduplicate_calls(candidates))
    return {
        VERDICTS_TABLE: shards.upsert(
            VERDICTS_TABLE, throttle_requests(requests), requests.select("call_id")
        )
    }


def stream_activation_throttle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one verdict per activate call in ``throttle_verdicts``. Rejected requests do not extend the cooldown."""
    store = Store(spark, data_dir, output_dir)
    requests = store.stream("desk_calls", files_per_batch).where(
        "kind = 'activate' AND return_id IS NOT NULL"
    )
    process_available_batches(
        store,
        VERDICTS_TABLE,
        requests.select(*_REQUEST_COLUMNS),
        partial(_recompute_verdicts, store),
    )
    return store[VERDICTS_TABLE].select("call_id", "return_id", "code", "blocked_by")
