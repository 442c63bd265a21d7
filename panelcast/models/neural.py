"""An ensemble of neural networks, trained data-parallel and scored by its mean logit.

Partitions are packed once into blocks of bounded size. In each Spark job, every block runs a
bounded number of mini-batch AdamW steps from the same weights, and the results are averaged,
weighted by row count (McDonald et al., 2010). More rows therefore mean more blocks, not more jobs.
Tasks return only parameters, and a failed task replays its steps from the checkpointed blocks with
the same seed.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.columns import LABEL, SCORE
from panelcast.functions.scores import mean_logit, sigmoid
from panelcast.models.inputs import X_CAT, X_NUM, TrainingSet
from panelcast.models.network import Network, adamw_step, as_matrix
from panelcast.operators.splits import SEED
from panelcast.shipping import ship_package
from panelcast.sources import filesystem
from panelcast.sources.scratch import checkpoint_folder
from panelcast.workers import settle_worker

logger = logging.getLogger(__name__)

# Maximum number of partition results summed at each node of the tree reduction.
_FAN_IN = 16

# Each partition is split into equal-sized blocks of about this many rows.
_BLOCK_ROWS = 65_536


class EpochLoss(NamedTuple):
    """The mean loss of all training rows under the averaged weights at the end of an epoch."""

    epoch: int
    n_rows: int
    loss: float


class _Block(NamedTuple):
    """A block of training rows as NumPy arrays, with ``number`` as its unique ID."""

    number: int
    numbers: np.ndarray
    codes: np.ndarray
    labels: np.ndarray

    def take(self, rows: np.ndarray) -> _Block:
        return _Block(self.number, *(column.take(rows, axis=0) for column in self[1:]))


@dataclass(frozen=True)
class NeuralEnsemble:
    """A fitted ensemble of networks and its training history."""

    network: Network
    weights: np.ndarray
    history: Sequence[EpochLoss]

    def with_member_logits(
        self, df: DataFrame, name: str = "member_outputs"
    ) -> DataFrame:
        """Add an array column of per-member logits to a DataFrame of model inputs."""
        network, weights = self.network, self.weights
        ship_package(df.sparkSession)

        @F.arrow_udf("array<double>")
        def member_logits(numeric: pa.Array, codes: pa.Array) -> pa.Array:
            logits = network.member_logits(
                weights,
                as_matrix(numeric, network.n_numeric),
                as_matrix(codes, len(network.cardinalities)),
            )
            offsets = np.arange(0, logits.size + 1, network.n_members, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, logits.ravel())

        return df.withColumn(name, member_logits(X_NUM, X_CAT))

    def predict(self, df: DataFrame, name: str = SCORE) -> DataFrame:
        """Add the probability of class 1 to a DataFrame of model inputs."""
        logits_df = self.with_member_logits(df, name)
        return logits_df.withColumn(name, mean_logit(name)).withColumn(
            name, sigmoid(name)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "network": asdict(self.network),
            "weights": self.weights.tolist(),
            "history": [entry._asdict() for entry in self.history],
        }
        filesystem.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeuralEnsemble:
        payload = filesystem.read_json(spark, path)
        history = [EpochLoss(**entry) for entry in payload["history"]]
        return cls(Network(**payload["network"]), np.array(payload["weights"]), history)


@dataclass(frozen=True)
class NeuralSettings:
    """Hyperparameters for the ensemble and its optimiser."""

    n_members: int = 4
    hidden: tuple[int, ...] = (32, 16)
    n_epochs: int = 30
    batch_size: int = 256
    learning_rate: float = 0.002
    weight_decay: float = 0.0003
    seed: int = SEED
    steps_per_average: int = 256

    def fit(self, training: TrainingSet) -> NeuralEnsemble:
        network = Network(
            training.n_numeric,
            list(training.cardinalities),
            list(self.hidden),
            self.n_members,
        )
        weights = network.initial_weights(self.seed)
        state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
        ship_package(training.rows.sparkSession)
        n_partitions = training.rows.rdd.getNumPartitions()
        blocks = _packed(training.rows, network, n_partitions)
        n_rows, max_block_rows = blocks.agg(F.sum("n_rows"), F.max("n_rows")).first()
        n_splits = math.ceil(
            max_block_rows / (self.steps_per_average * self.batch_size)
        )

        n_steps, snapshots = 0.0, []
        for epoch in range(self.n_epochs):
            for split in range(n_splits):
                row_indices = (
                    self._drawn(epoch, split, n_splits) if n_splits > 1 else None
                )
                train = partial(
                    self._train, network, state, n_steps, epoch * n_splits + split
                )
                totals = _add_up(
                    _sum_per_shard(blocks, network, train, row_indices), n_partitions
                )
                means = totals[1:] / totals[0]
                n_steps = float(means[0])
                state = means[1:].reshape(state.shape)
            snapshots.append(state[0].astype(np.float32))
            logger.info("Finished epoch %d of %d", epoch + 1, self.n_epochs)

        evaluate = partial(_losses, network, snapshots)
        losses = _add_up(_sum_per_shard(blocks, network, evaluate), n_partitions)
        history = [
            EpochLoss(n, n_rows, loss / n_rows)
            for n, loss in enumerate(losses.tolist())
        ]
        logger.info("Losses by epoch: %s", [round(entry.loss, 6) for entry in history])
        return NeuralEnsemble(network, state[0], history)

    def _drawn(self, epoch: int, split: int, n_splits: int) -> Column:
        """Return the indices of a block's rows that hash to the given split of an epoch."""
        hash_sql = f"xxhash64({self.seed}, {epoch}, shiftleft(number, 33) + place)"
        indices_sql = "sequence(0L, n_rows - 1)"
        return F.expr(
            f"filter({indices_sql}, place -> pmod({hash_sql}, {n_splits}) = {split})"
        )

    def _train(
        self,
        network: Network,
        start: np.ndarray,
        step: float,
        round_index: int,
        block: _Block,
    ) -> np.ndarray:
        """Train for one pass over a block; return (1, steps, optimiser state) times its size."""
        rng = np.random.default_rng([self.seed, round_index, block.number])
        order = rng.permutation(len(block.labels))
        _, *columns = block.take(order)
        state = start.astype(np.float32)
        for offset in range(0, len(order), self.batch_size):
            batch = slice(offset, offset + self.batch_size)
            _, gradient = network.loss_and_gradient(
                state[0], *(col[batch] for col in columns)
            )
            step += 1
            adamw_step(state, gradient, step, self.learning_rate, self.weight_decay)
        return len(order) * np.concatenate([[1.0, step], state.ravel()])


def _losses(
    network: Network, snapshots: Sequence[np.ndarray], block: _Block
) -> np.ndarray:
    """Return a block's total cross-entropy for each weight snapshot."""
    _, numeric, codes, labels = block
    logits = (
        network.member_logits(weights, numeric, codes).mean(axis=1)
        for weights in snapshots
    )
    return np.array(
        [np.sum(np.logaddexp(0, logit) - labels * logit) for logit in logits]
    )


def _code_type(network: Network) -> np.dtype:
    return np.min_scalar_type(max(network.cardinalities, default=0))


def _packed(rows: DataFrame, network: Network, n_partitions: int) -> DataFrame:
    """Pack and checkpoint each partition as one row per block to avoid later per-row conversion."""
    dtypes = (np.float32, _code_type(network), np.float32)
    block_rows = _BLOCK_ROWS

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition := list(batches):
            numeric, codes, labels = pa.concat_batches(partition).columns
            numeric = as_matrix(numeric, network.n_numeric)
            codes = as_matrix(codes, len(network.cardinalities))
            n_blocks = max(1, round(len(labels) / block_rows))
            chunks = [
                np.array_split(col, n_blocks)
                for col in (numeric, codes, labels.to_numpy())
            ]
            for index, columns in enumerate(zip(*chunks)):
                block_id = index * n_partitions + TaskContext.get().partitionId()
                packed = [
                    [col.astype(dtype).tobytes()] for col, dtype in zip(columns, dtypes)
                ]
                values = [[len(columns[0])], [block_id], *packed]
                yield pa.record_batch(dict(zip(("n_rows", *_Block._fields), values)))

    schema = "n_rows long, number long, numbers binary, codes binary, labels binary"
    checkpoint_folder(rows.sparkSession)
    return (
        rows.select(X_NUM, X_CAT, LABEL).mapInArrow(pack_partition, schema).checkpoint()
    )


def _unpack_blocks(batch: pa.RecordBatch, network: Network) -> Iterator[_Block]:
    for row in batch.to_struct_array():
        n_rows = row["n_rows"].as_py()
        block = _Block(
            row["number"].as_py(),
            np.frombuffer(row["numbers"].as_py(), np.float32).reshape(n_rows, -1),
            np.frombuffer(row["codes"].as_py(), _code_type(network)).reshape(
                n_rows, -1
            ),
            np.frombuffer(row["labels"].as_py(), np.float32),
        )
        use_all_rows = "drawn" not in batch.schema.names
        yield block if use_all_rows else block.take(row["drawn"].values.to_numpy())


def _sum_per_shard(
    blocks: DataFrame,
    network: Network,
    block_fn: Callable[[_Block], np.ndarray],
    drawn: Column | None = None,
) -> DataFrame:
    """Sum ``block_fn`` over each partition's blocks, returning one packed vector per partition.

    If given, ``drawn`` holds the indices of the rows to use from each block.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        if results := [
            block_fn(block)
            for batch in batches
            for block in _unpack_blocks(batch, network)
        ]:
            yield pa.record_batch({"totals": [sum(results).tobytes()]})

    blocks = blocks if drawn is None else blocks.withColumn("drawn", drawn)
    return blocks.mapInArrow(sum_partition, "totals binary")


def _add_up(vectors: DataFrame, n_partitions: int) -> np.ndarray:
    """Sum the packed vectors, one per partition, with a tree reduction."""

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = [vector for batch in batches for vector in batch.column(0).to_pylist()]
        if packed:
            yield pa.record_batch(
                {"totals": [sum(map(np.frombuffer, sorted(packed))).tobytes()]}
            )

    while n_partitions > _FAN_IN:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        vectors = vectors.repartition(n_partitions, "totals").mapInArrow(
            sum_vectors, vectors.schema
        )
    return sum(np.frombuffer(row.totals) for row in vectors.collect())
