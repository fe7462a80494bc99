"""A byte-level context-mixing language model, based on Mahoney, "Adaptive weighing of context models" (2005).

Six predictors, with context orders of 0 to 5 bytes, look up exact counts of the next bit being 0 or 1.
Their log-odds are mixed using a weight vector that a gate selects by bit position and predictor confidence,
and an adaptive probability map (APM) refines the result. The weights and the APM are trained online.

An *event* is a byte together with the five preceding bytes. A corpus has far fewer distinct events than bytes, so
Spark aggregates them first and all bit-level work runs per distinct event. Texts are normalized by lowercasing
A-Z, joining the words with single spaces and appending a line feed.

The counts remain in a Spark table, sharded by the last three context bytes, so each shard holds all counts for
its contexts of three to five bytes. Only the aggregates for shorter contexts, which every shard needs, are
broadcast: there are at most ``256**3`` of them, regardless of corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    find_run_boundaries,
    slice_text_batches,
)
from starwright.operators.joins import get_shuffle_partitions
from starwright.sources.scratch import (
    materialize,
    materialize_bucketed,
    eager_shuffle_cleanup,
)

_CONTEXT_BYTES = 5
_CONTEXT_MASK = (1 << 8 * _CONTEXT_BYTES) - 1
_SHARD_BYTES = 3
_ORDERS = range(_CONTEXT_BYTES + 1)
_SHORT_ORDERS = _ORDERS[:_SHARD_BYTES]
_LONG_ORDERS = _ORDERS[_SHARD_BYTES:]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A predictor's confidence is the number of these thresholds that its context count has reached.
_CONFIDENCE_STEPS = (1, 3, 8, 32, 128)
_CONFIDENCE = np.searchsorted(
    _CONFIDENCE_STEPS, np.arange(_CONFIDENCE_STEPS[-1] + 1), "right"
).astype(np.uint8)
_NUM_GATES = 8 * (len(_CONFIDENCE_STEPS) * len(_ORDERS) + 1)
_MAX_LOG_ODDS = 12
_MAP_STEPS = 2 * _MAX_LOG_ODDS + 1
_WEIGHT_RATE, _MAP_RATE = 0.06, 0.03

_EVENTS_PER_BATCH = 2048
_EVENTS_PER_UPDATE = 256
_EVENTS_PER_LEARNER = 100_000
_MAX_CACHED_EVENTS = 1 << 21
_MAX_REPLAYS = 4096
_EVENTS_PER_SHARD = 1 << 16
_REQUESTS_PER_TILE = 1 << 20
_BLOCK_BYTES = 16 << 20


def _init_weights() -> np.ndarray:
    return np.full((_NUM_GATES, len(_ORDERS)), 1 / len(_ORDERS), np.float32)


@dataclass
class ContextModel:
    """Model state: event counts, gated mixer weights and APM corrections.

    ``counts`` holds each distinct training ``event`` and its ``count``, and is stored in the shared directory.
    ``corrections`` is indexed by partial byte and rounded log-odds, and is added to the mixed log-odds.
    """

    counts: DataFrame
    weights: np.ndarray = field(default_factory=_init_weights)
    corrections: np.ndarray = field(
        default_factory=lambda: np.zeros(256 * _MAP_STEPS, np.float32)
    )


class _ContextCounts:
    """Lookup table of next-byte counts for the given context ``orders``, built from ``event`` and ``count`` rows."""

    def __init__(self, rows: pa.Table, orders: range):
        events = rows["event"].to_numpy().view(np.uint64)
        event_counts = rows["count"].to_numpy()
        self._tables = []
        for order in orders:
            ngrams = _extract_ngrams(events, order)
            sort_idx = np.argsort(ngrams)
            bounds = find_run_boundaries(ngrams[sort_idx])
            self._tables.append(
                (
                    order,
                    ngrams[sort_idx[bounds[:-1]]],
                    lengths_to_offsets(event_counts[sort_idx])[bounds],
                )
            )

    def look_up(self, events: np.ndarray) -> np.ndarray:
        """For each order and event, count the bytes after its context that share the target's first 0 to 8 bits."""
        counts_by_order = []
        suffix_bits = np.arange(8, -1, -1)[:, None]
        for order, known_ngrams, prefix_sums in self._tables:
            ngrams, inverse = np.unique(
                _extract_ngrams(events, order), return_inverse=True
            )
            starts = ngrams >> suffix_bits << suffix_bits
            counts = (
                prefix_sums[np.searchsorted(known_ngrams, starts + (1 << suffix_bits))]
                - prefix_sums[np.searchsorted(known_ngrams, starts)]
            )
            counts_by_order.append(counts.T[inverse])
        return np.stack(counts_by_order)


@dataclass
class _Mixer:
    """Predicts each event's target bits from its context counts."""

    weights: np.ndarray
    corrections: np.ndarray

    def predict(self, events: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the input log-odds, gate, mixed log-odds, APM cell and refined log-odds for each event and bit."""
        totals = counts[..., :-1]
        matches = counts[..., 1:]
        inputs = np.log(
            (matches.astype(np.float32) + 0.2)
            / ((totals - matches).astype(np.float32) + 0.2)
        )
        inputs *= (2 * _extract_target_bits(events) - 1).astype(np.float32)
        gates = _CONFIDENCE.take(totals, mode="clip").sum(
            axis=0, dtype=np.uint8
        ) * np.intp(8) + np.arange(8)
        mixed = (
            (self.weights.T.take(gates, axis=1) * inputs)
            .sum(axis=0)
            .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        partial_bytes = (_extract_target_bytes(events) | 256) >> np.arange(8, 0, -1)
        cells = partial_bytes * _MAP_STEPS + np.rint(mixed + _MAX_LOG_ODDS).astype(
            np.intp
        )
        return inputs, gates, mixed, cells, mixed + self.corrections.take(cells)

    def costs(self, events: np.ndarray, *tables: _ContextCounts) -> np.ndarray:
        """Return each target byte's coding cost in bits. ``tables`` must cover all orders, lowest first."""
        costs = np.empty(len(events))
        for start in range(0, len(events), _EVENTS_PER_BATCH):
            batch = events[start : start + _EVENTS_PER_BATCH]
            *_, log_odds = self.predict(
                batch, np.concatenate([table.look_up(batch) for table in tables])
            )
            costs[start : start + len(batch)] = np.log1p(
                np.exp(log_odds * (1.0 - 2 * _extract_target_bits(batch)))
            ).sum(axis=1)
        return costs / log(2)


def train(documents: DataFrame) -> ContextModel:
    """Train a model on every byte of ``text``. Nulls are treated as empty, and duplicate rows are all counted.

    Counts are exact for every distinct event. Online learning is sequential, so events are hash-partitioned across
    learners whose parameters are then averaged. The model is independent of the input partitioning.
    With no training documents, every byte costs 8 bits.
    """
    with eager_shuffle_cleanup(documents.sparkSession):
        texts = documents.select(F.coalesce("text", F.lit("")).alias("text"))
        partial_counts = texts.mapInArrow(_count_events, "event long, count long")
        model = ContextModel(
            materialize(
                partial_counts.groupBy("event").agg(F.sum("count").alias("count")),
                "event-counts",
            )
        )
        num_distinct, total = model.counts.agg(F.count("*"), F.sum("count")).first()
        return _train_mixer(model, num_distinct, total) if num_distinct else model


def score(
    documents: DataFrame, model: ContextModel, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with ``n_bytes``, total ``bits``, ``bits_per_byte`` and ``score`` (the log10 probability).

    Scoring does not update the model, so each score depends only on its own text. Null or empty text is scored as
    just the trailing line feed. All rows and other columns are preserved, but the four outputs are overwritten.

    Rows are stored in blocks of about ``block_bytes``, which does not affect the result. Each block requests the
    costs of its distinct events from the shards, so the texts are never shuffled.
    """
    cost_schema = StructType.fromDDL("n_bytes long, bits double")
    texts = documents.drop(*cost_schema.names).withColumn(
        "text", F.coalesce("text", F.lit(""))
    )
    schema = StructType([*texts.drop("text").schema, *cost_schema])
    blocks = texts.mapInArrow(
        partial(_serialize_blocks, block_bytes),
        "rows binary, events binary, n_events long",
    )
    blocks_with_ids = blocks.withColumn("block", F.monotonically_increasing_id())
    blocks = materialize_bucketed(
        blocks_with_ids, "event-blocks", "block", get_shuffle_partitions(documents)
    )
    cogrouped = blocks.groupBy("block").cogroup(
        _compute_block_costs(blocks, model).groupBy("block")
    )
    arrow_schema = to_arrow_schema(schema)
    scored = cogrouped.applyInArrow(
        lambda block, shard_costs: _score_block(block, shard_costs).cast(arrow_schema),
        schema,
    )
    return scored.withColumns(
        {
            "bits_per_byte": F.col("bits") / F.col("n_bytes"),
            "score": F.col("bits") * -log10(2),
        }
    )


def _encode_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all events in text order, with the target byte most significant, and the event count per text."""
    padding = b"\n" * _CONTEXT_BYTES
    padded = [
        padding + b" ".join(text.lower().split()) + b"\n"
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    data = b"".join([*padded, bytes(8)])
    windows = np.ndarray(offsets[-1], "<u8", data, strides=(1,)) & np.uint64(
        _CONTEXT_MASK << 8 | 255
    )
    cross_boundary_idx = offsets[1:, None] - 1 - np.arange(_CONTEXT_BYTES)
    return (
        np.delete(windows, cross_boundary_idx.ravel()),
        np.diff(offsets) - _CONTEXT_BYTES,
    )


def _extract_target_bytes(events: np.ndarray) -> np.ndarray:
    return (events >> 8 * _CONTEXT_BYTES).astype(np.intp)[:, None]


def _extract_target_bits(events: np.ndarray) -> np.ndarray:
    return _extract_target_bytes(events) >> np.arange(7, -1, -1) & 1


def _extract_contexts(events: np.ndarray, order: int) -> np.ndarray:
    return (events & _CONTEXT_MASK) >> 8 * (_CONTEXT_BYTES - order)


def _extract_ngrams(events: np.ndarray, order: int) -> np.ndarray:
    """Pack the last ``order`` context bytes into the high bits and the target byte into the low bits."""
    return (_extract_contexts(events, order) << 8 | events >> 8 * _CONTEXT_BYTES).view(
        np.int64
    )


def _compute_shard_ids(events: np.ndarray, shards: int) -> np.ndarray:
    return (_extract_contexts(events, _SHARD_BYTES) * _HASH_MULTIPLIER >> 32).view(
        np.int64
    ) % shards


def _unpack_binary(cells: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), dtype)


def _count_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's events, flushing partial counts whenever the cache exceeds its size limit."""
    events = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in slice_text_batches(batches):
        batch_events, batch_counts = np.unique(
            _encode_events(batch["text"])[0], return_counts=True
        )
        indices, is_new = _search_sorted_events(events, batch_events)
        counts[indices[~is_new]] += batch_counts[~is_new]
        events = np.insert(events, indices[is_new], batch_events[is_new])
        counts = np.insert(counts, indices[is_new], batch_counts[is_new])
        if len(events) > _MAX_CACHED_EVENTS:
            yield pa.record_batch({"event": events.view(np.int64), "count": counts})
            events, counts = events[:0], counts[:0]
    yield pa.record_batch({"event": events.view(np.int64), "count": counts})


def _search_sorted_events(
    sorted_events: np.ndarray, events: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's insertion index in ``sorted_events`` and a mask of the events not found."""
    indices = np.searchsorted(sorted_events, events)
    return indices, (
        sorted_events.take(indices, mode="clip") != events
        if len(sorted_events)
        else np.ones(len(events), bool)
    )


def _broadcast_short_context_counts(counts: DataFrame) -> Broadcast:
    """Aggregate and broadcast the counts for contexts shorter than the shard key."""
    dropped_bits = 8 * (_CONTEXT_BYTES - _SHORT_ORDERS[-1])
    truncated_event = F.col("event").bitwiseAND(-1 << dropped_bits).alias("event")
    short_counts = counts.groupBy(truncated_event).agg(F.sum("count").alias("count"))
    return counts.sparkSession.sparkContext.broadcast(
        _ContextCounts(short_counts.toArrow(), _SHORT_ORDERS)
    )


def _shard_counts(counts: DataFrame, num_distinct: int) -> tuple[DataFrame, int]:
    """Return the counts with a ``shard`` column, and the number of shards, which scales with ``num_distinct``."""
    num_shards = max(
        get_shuffle_partitions(counts), ceil(num_distinct / _EVENTS_PER_SHARD)
    )

    def add_shard_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "shard",
                _compute_shard_ids(
                    batch["event"].to_numpy().view(np.uint64), num_shards
                ),
            )

    return (
        counts.mapInArrow(add_shard_ids, "event long, count long, shard long"),
        num_shards,
    )


def _with_long_context_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append the long-context counts to each event in a shard."""
    shard = pa.Table.from_batches(batches).select(["event", "count"])
    table = _ContextCounts(shard, _LONG_ORDERS)
    for batch in shard.to_batches(_EVENTS_PER_BATCH):
        counts = table.look_up(batch["event"].to_numpy().view(np.uint64)).swapaxes(0, 1)
        yield batch.append_column(
            "long_counts",
            pack_binary(counts.ravel(), np.arange(len(counts) + 1) * counts[0].size),
        )


def _train_mixer(model: ContextModel, num_distinct: int, total: int) -> ContextModel:
    """Run the online learners and average each parameter, weighted by the sample weight each learner saw for it."""
    sharded_counts, _ = _shard_counts(model.counts, num_distinct)
    events = sharded_counts.groupBy("shard").applyInArrow(
        _with_long_context_counts, "event long, count long, long_counts binary"
    )
    # Split frequent events into several lower-weight replays so that each learner gets a representative sample.
    num_replays = F.least(
        F.ceil(F.col("count") * (num_distinct / total)), F.lit(_MAX_REPLAYS)
    )
    weight = (F.col("count") / num_replays * (num_distinct / total)).alias("weight")
    samples = events.select(
        "event",
        "long_counts",
        weight,
        F.explode(F.sequence(F.lit(1), num_replays)).alias("replay"),
    )
    samples = samples.select(
        "event", "long_counts", "weight", F.xxhash64("event", "replay").alias("turn")
    )
    assigned_samples = samples.withColumn(
        "learner", F.pmod("turn", F.lit(ceil(num_distinct / _EVENTS_PER_LEARNER)))
    )

    short_counts_bc = _broadcast_short_context_counts(model.counts)
    initial_mixer = _Mixer(model.weights, model.corrections)
    learner_parameters = assigned_samples.groupBy("learner").applyInArrow(
        lambda group: _train_online(initial_mixer, short_counts_bc.value, group),
        "parameter long, value float, evidence double",
    )
    weighted_mean = F.sum(F.col("value") * F.col("evidence")) / F.sum("evidence")
    parameters = np.concatenate([model.weights.ravel(), model.corrections])
    for index, value in (
        learner_parameters.where("evidence > 0")
        .groupBy("parameter")
        .agg(weighted_mean)
        .collect()
    ):
        parameters[index] = value
    short_counts_bc.destroy()
    weights, corrections = np.split(parameters, [model.weights.size])
    return ContextModel(model.counts, weights.reshape(model.weights.shape), corrections)


def _train_online(
    initial_mixer: _Mixer, short_counts: _ContextCounts, samples: pa.Table
) -> pa.Table:
    """Train one learner by minimizing the coding cost with mini-batch AdaGrad."""
    weights = initial_mixer.weights.copy()
    corrections = initial_mixer.corrections.copy()
    mixer = _Mixer(weights, corrections)
    weight_sq_grad_sum = np.ones(weights.shape)
    map_sq_grad_sum = np.ones(corrections.shape)
    gate_evidence = np.zeros(_NUM_GATES)
    map_evidence = np.zeros(corrections.shape)
    for batch in samples.sort_by("turn").to_batches(_EVENTS_PER_UPDATE):
        events, sample_weights = batch["event"].to_numpy().view(np.uint64), np.repeat(
            batch["weight"].to_numpy(), 8
        )
        long_counts = _unpack_binary(batch["long_counts"], np.int64).reshape(
            len(events), len(_LONG_ORDERS), -1
        )
        bits, counts = _extract_target_bits(events), np.concatenate(
            [short_counts.look_up(events), long_counts.swapaxes(0, 1)]
        )
        # Leave-one-out: the counts already include this byte, so subtract it to simulate unseen text.
        inputs, gates, mixed, cells, refined = mixer.predict(events, counts - 1)
        mix_error, map_error = (
            sample_weights * (bits - 1 / (1 + np.exp(-log_odds))).ravel()
            for log_odds in (mixed, refined)
        )
        gates, cells = gates.ravel(), cells.ravel()

        gradient = np.column_stack(
            [
                np.bincount(gates, mix_error * log_odds.ravel(), _NUM_GATES)
                for log_odds in inputs
            ]
        )
        weight_sq_grad_sum += gradient**2
        weights += _WEIGHT_RATE * gradient / np.sqrt(weight_sq_grad_sum)
        gradient = np.bincount(cells, map_error, len(corrections))
        map_sq_grad_sum += gradient**2
        corrections += _MAP_RATE * gradient / np.sqrt(map_sq_grad_sum)
        gate_evidence += np.bincount(gates, sample_weights, _NUM_GATES)
        map_evidence += np.bincount(cells, sample_weights, len(corrections))

    values = np.concatenate([weights.ravel(), corrections])
    evidence = np.concatenate([np.repeat(gate_evidence, len(_ORDERS)), map_evidence])
    return pa.table(
        {"parameter": np.arange(len(values)), "value": values, "evidence": evidence}
    )


def _serialize_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its ``rows`` as a compressed Arrow stream and its sorted distinct ``events``."""
    slices = slice_text_batches(batches)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for first_batch in slices:
        pa.default_memory_pool().release_unused()
        sink = pa.BufferOutputStream()
        events = np.empty(0, np.uint64)
        size = 0
        with pa.ipc.new_stream(sink, first_batch.schema, options=options) as writer:
            for batch in chain([first_batch], slices):
                writer.write_batch(batch)
                batch_events = np.sort(_encode_events(batch["text"])[0])
                batch_events = batch_events[find_run_boundaries(batch_events)[:-1]]
                indices, is_new = _search_sorted_events(events, batch_events)
                events, size = (
                    np.insert(events, indices[is_new], batch_events[is_new]),
                    size + batch.nbytes,
                )
                if size >= block_bytes or len(events) > _MAX_CACHED_EVENTS:
                    break
        rows = sink.getvalue().to_pybytes()
        yield pa.record_batch(
            {"rows": [rows], "events": [events.tobytes()], "n_events": [len(events)]}
        )


def _compute_block_costs(blocks: DataFrame, model: ContextModel) -> DataFrame:
    """Return the event ``costs`` per ``block`` and ``shard``, with the total shard count in ``shards``.

    Every block requests the frequent events, so blocks are salted by ``lane`` and each shard is replicated per lane.
    """
    sharded_counts, num_shards = _shard_counts(model.counts, model.counts.count())
    num_salts = ceil(
        (blocks.agg(F.sum("n_events")).first()[0] or 1)
        / (num_shards * _REQUESTS_PER_TILE)
    )
    short_counts_bc = _broadcast_short_context_counts(model.counts)
    mixer = _Mixer(model.weights, model.corrections)

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, event_bytes in zip(
                batch["block"].to_pylist(), batch["events"]
            ):
                events = np.frombuffer(event_bytes.as_py(), np.uint64)
                shard_ids = _compute_shard_ids(events, num_shards)
                sort_idx = np.argsort(shard_ids, kind="stable")
                bounds = find_run_boundaries(shard_ids[sort_idx])
                target_shards = shard_ids[sort_idx[bounds[:-1]]]
                packed_events = pack_binary(events[sort_idx], bounds)
                yield pa.record_batch(
                    {
                        "block": np.full(len(target_shards), block_id),
                        "shard": target_shards,
                        "events": packed_events,
                    }
                )

    def compute_costs(requests: pa.Table, counts: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        events, inverse = np.unique(
            _unpack_binary(requests["events"], np.uint64), return_inverse=True
        )
        costs = mixer.costs(
            events, short_counts_bc.value, _ContextCounts(counts, _LONG_ORDERS)
        )[inverse]
        packed_costs = pack_binary(
            costs,
            lengths_to_offsets(
                pc.binary_length(requests["events"]).to_numpy() // events.itemsize
            ),
        )
        key_columns = {"block": requests["block"], "shard": requests["shard"]}
        return pa.table(
            {
                **key_columns,
                "shards": np.full(len(requests), num_shards),
                "costs": packed_costs,
            }
        )

    requests = blocks.select("block", "events").mapInArrow(
        build_requests, "block long, shard long, events binary"
    )
    requests = requests.withColumn("lane", F.pmod(F.hash("block"), F.lit(num_salts)))
    replicated_counts = sharded_counts.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    cogrouped = requests.groupBy("shard", "lane").cogroup(
        replicated_counts.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(
        compute_costs, "block long, shard long, shards long, costs binary"
    )


def _score_block(block: pa.Table, shard_costs: pa.Table) -> pa.Table:
    """Sum the event costs for each text in a block."""
    pa.default_memory_pool().release_unused()
    block_events = _unpack_binary(block["events"], np.uint64)
    request_order = np.argsort(
        _compute_shard_ids(block_events, shard_costs["shards"][0].as_py()),
        kind="stable",
    )
    costs = np.empty(len(block_events))
    scored_batches = []
    costs[request_order] = _unpack_binary(
        shard_costs.sort_by("shard")["costs"], np.float64
    )
    for batch in pa.ipc.open_stream(block["rows"][0].as_py()):
        events, lengths = _encode_events(batch["text"])
        # An event leaves 16 bits unused, enough to hold its text's row index within the batch.
        entries = np.sort(
            events << 16 | np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
        )
        bounds = find_run_boundaries(entries >> 16)
        entry_costs = np.repeat(
            costs[np.searchsorted(block_events, entries[bounds[:-1]] >> 16)],
            np.diff(bounds),
        )
        bits = np.bincount((entries & 0xFFFF).view(np.int64), entry_costs)
        scored_batches.append(
            batch.append_column("n_bytes", lengths)
            .append_column("bits", bits)
            .drop_columns("text")
        )
    return pa.Table.from_batches(scored_batches)
