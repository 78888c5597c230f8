"""Near-duplicate vectors through an inverted multi-index.

Equal vectors collapse to one with a count.  Every other vector is indexed in
one cell of a product grid, and looks for partners in the cells around its
own, nearest first, as far as the target recall needs.  Pairs met in a cell
are compared exactly.  A cell with very many vectors is dealt out in parts,
and each part gives one link per vector, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.components import connected_components
from gaugeworks.llm.grouped import sorted_groups
from gaugeworks.interim import stored
from gaugeworks.llm.product_cells import ProductCells

#: Vectors the codebooks are fitted to, at most; every vector is indexed.
SAMPLE_ROWS = 4000
#: Vectors a cell should hold; the grid grows with the table.
CELL_ROWS = 200
#: Vectors of a part of a cell, and of a block of them that looks up partners.
PART_ROWS = 4096


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed doubles of each usable vector, else null."""
    for batch in batches:
        keys = []
        for v in batch.column(1).to_pylist():
            x = np.array(v if v and None not in v else [], np.float64)
            keys.append((x + 0.0).tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary())], ["vec_id", "key"])


def _unit(keys: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(keys), np.float64).reshape(len(keys), -1)
    x = x / np.abs(x).max(axis=1)[:, None]  # squares of huge or tiny numbers stay finite
    return x / np.linalg.norm(x, axis=1)[:, None]


def _classes(links: np.ndarray, queries: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each query and each base vector reaches by ``links``."""
    q, b = queries.copy(), base.copy()
    none = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(links, q[:, None], none).min(axis=0, initial=none))
        new_q = np.minimum(q, np.where(links, new_b[None, :], none).min(axis=1, initial=none))
        if (new_b == b).all() and (new_q == q).all():
            return q, b
        q, b = new_q, new_b


def _match(batches: Iterator[pa.RecordBatch], cosine: float, rows: int) -> Iterator[pa.RecordBatch]:
    """Partners and class of the vectors that meet in each part of a cell.

    At most ``rows`` vectors look up partners at a time, as full cells around
    a small one may send it very many.
    """
    for group in sorted_groups(batches, ["cell", "part", "block"]):
        base, queries = group.filter(group["indexed"]), group.filter(pc.invert(group["indexed"]))
        if not base.num_rows or not queries.num_rows:
            continue
        ids, copies, points = base["vec_id"].to_numpy(), base["copies"].to_numpy(), _unit(base["key"].to_pylist())
        for at in range(0, queries.num_rows, rows):
            asking = queries.slice(at, rows)
            own = asking["vec_id"].to_numpy()
            links = _unit(asking["key"].to_pylist()) @ points.T >= cosine
            links &= own[:, None] != ids[None, :]
            hit = links.any(axis=1)
            if hit.any():
                links, own = links[hit], own[hit]
                q, b = _classes(links, own, ids)
                some = links.any(axis=0)
                partners = np.concatenate([links @ copies, np.zeros(some.sum(), np.int64)])
                columns = [np.concatenate([own, ids[some]]), partners, np.concatenate([q, b[some]])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["vec_id", "partners", "root"])


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.999) -> DataFrame:
    """Classes of vectors linked by a cosine of at least ``cosine``.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers);
    further columns are not read.  Returns ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest vec_id reachable
    by links) and ``kept`` (it is its own component), one row per input row.
    No pair below ``cosine`` is linked; one at or above it is found with
    chance ``recall`` or better, equal vectors always.

    Vectors that are null, empty, zero, or hold null or non-finite numbers
    link with nothing, nor do vectors of different lengths.  A row without
    vec_id takes no part.  Repeated rows count as vectors of their own.
    """
    wanted = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    keyed = stored(wanted.mapInArrow(_keys, "vec_id bigint, key binary"), "vectors")
    usable = keyed.where("key is not null and vec_id is not null")
    single = stored(usable.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    total = single.count()
    words = max(2, round((total / CELL_ROWS) ** 0.5))
    sample: dict[int, list[bytes]] = {}
    for row in single.select("key").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).toLocalIterator():
        sample.setdefault(len(row["key"]) // 8, []).append(bytes(row["key"]))
    indexes = {}
    for size, keys in sample.items():
        points = _unit(keys)
        cells = ProductCells.fit(points, words)
        indexes[size] = (cells, cells.reach(points, cosine, recall))

    def index_of(size: int) -> tuple[ProductCells, float]:
        """Lengths too rare for the sample have a single cell."""
        return indexes.get(size) or (ProductCells(np.zeros((1, size // 2)), np.zeros((1, size - size // 2))), 1.0)

    def by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        keys = batch.column("key").to_pylist()
        sizes = np.array([len(k) // 8 for k in keys])
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            yield size, rows, _unit([keys[k] for k in rows])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, points in by_size(batch):
                cells = index_of(size)[0].cells(points) + (size << 32)
                yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64())], ["cell"])

    # The grid has a fixed number of cells for a table's size, so this is a short list.
    full = single.select("key").mapInArrow(place, "cell bigint").groupBy("cell").count().where(F.col("count") > PART_ROWS)
    parts = {cell: -(-n // PART_ROWS) for cell, n in full.collect()}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                for size, rows, points in by_size(piece):
                    index, reach = index_of(size)
                    who, cells = index.visits(points, reach)
                    for indexed, rows_of, at_cells in ((True, np.arange(len(rows)), index.cells(points)), (False, who, cells)):
                        at_cells = at_cells + (size << 32)
                        n = np.array([parts.get(c, 1) for c in at_cells.tolist()])
                        ids = piece.column("vec_id").to_numpy()[rows[rows_of]]
                        repeats = np.repeat(np.arange(len(n)), n)  # to every part, or block
                        every = np.arange(len(repeats)) - np.repeat(np.cumsum(n) - n, n)
                        own = (ids % n)[repeats]
                        columns = [at_cells[repeats], own if indexed else every, every if indexed else own]
                        taken = piece.take(pa.array(rows[rows_of][repeats]))
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(c, pa.int64()) for c in columns), pa.array(np.full(len(repeats), indexed)), *taken.columns],
                            ["cell", "part", "block", "indexed", *taken.schema.names],
                        )

    groups = ["cell", "part", "block"]
    met = single.mapInArrow(meet, "cell bigint, part bigint, block bigint, indexed boolean, key binary, vec_id bigint, copies bigint")
    found = stored(
        met.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(lambda b: _match(b, cosine, PART_ROWS), "vec_id bigint, partners bigint, root bigint"),
        "vector-links",
    )
    classes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    partners = found.groupBy("vec_id").agg(F.sum("partners").alias("partners"))
    known = single.join(partners, "vec_id", "left").join(classes.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    known = known.select(
        "key",
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("links"),
        F.coalesce("component", "vec_id").alias("component"),
    )
    usable_id = F.col("vec_id").isNotNull()
    component = F.when(usable_id, F.coalesce("component", "vec_id"))
    return keyed.join(known, "key", "left").select(
        "vec_id",
        F.when(usable_id, F.coalesce("links", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
