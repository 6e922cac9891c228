"""Connected groups of grid cells and k-means centres of point locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets of the eight neighbouring cells and the cell itself.
NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]

# Label tables (about 16 bytes a cell) are broadcast up to this many cells; a larger
# cell set joins by shuffle on the cell keys.
MAX_BROADCAST_CELLS = 2_000_000


def _small(df: DataFrame, fits: bool) -> DataFrame:
    return F.broadcast(df) if fits else df


def _neighbour_edges(cells: DataFrame, fits: bool = True) -> DataFrame:
    """(u_x, u_y, v_x, v_y): ordered pairs of distinct cells that touch in 8 directions.

    Each cell is shifted to its eight neighbours and equi-joined back on the shifted key,
    so the pairs cost at most eight rows per cell.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in NEIGHBOUR_OFFSETS if (dx, dy) != (0, 0)])
    shifted = cells.select(F.col("cell_x").alias("u_x"), F.col("cell_y").alias("u_y"),
                           F.explode(offsets).alias("o")).select(
        "u_x", "u_y", (F.col("u_x") + F.col("o.dx")).alias("v_x"), (F.col("u_y") + F.col("o.dy")).alias("v_y"))
    targets = cells.select(F.col("cell_x").alias("v_x"), F.col("cell_y").alias("v_y"))
    return shifted.join(_small(targets, fits), ["v_x", "v_y"]).select("u_x", "u_y", "v_x", "v_y")


def _hook(labels: DataFrame, edges: DataFrame, jumps: int, fits: bool = True) -> DataFrame:
    """One round: every label group takes the least label across its outgoing edges.

    The label table is broadcast (one row per cell of a fixed grid) and looked up for
    both ends of every edge. Grouping by the source label gives, for each label, the
    least smaller label it touches; the resulting label-to-label map is shortened by
    `jumps` broadcast lookups so that chains of groups merged in this round collapse at
    once. A cell's new label is its label's image under the map; `moved` marks changes.
    """
    table = _small(labels.select("cell_x", "cell_y", "label"), fits)
    at_u = table.select(F.col("cell_x").alias("u_x"), F.col("cell_y").alias("u_y"), F.col("label").alias("lu"))
    at_v = table.select(F.col("cell_x").alias("v_x"), F.col("cell_y").alias("v_y"), F.col("label").alias("lv"))
    crossing = (edges.join(at_u, ["u_x", "u_y"]).join(at_v, ["v_x", "v_y"])
                .where(F.col("lv") < F.col("lu")))
    hooks = crossing.groupBy("lu").agg(F.min("lv").alias("to")).withColumnRenamed("lu", "label")
    for _ in range(jumps):
        step = _small(hooks.select(F.col("label").alias("to"), F.col("to").alias("next")), fits)
        hooks = hooks.join(step, "to", "left").select("label", F.least("to", F.coalesce("next", "to")).alias("to"))
    moved = labels.join(_small(hooks, fits), "label", "left")
    return moved.select("cell_x", "cell_y", F.coalesce("to", "label").alias("label"),
                        F.col("to").isNotNull().alias("moved"))


def connected_cells(cells: DataFrame, folder: str | None = None, max_rounds: int = 10_000,
                    jumps: int = 3) -> DataFrame:
    """(cell_x, cell_y, n, cluster_id, cluster_cells, cluster_n) for cells touching in 8 directions.

    Every cell starts with its own id (cell_x * 100 + cell_y) as label. Each round, every
    group of cells sharing a label hooks onto the least label across the edges leaving
    the group, so each unfinished group merges with a neighbouring group and the number
    of rounds grows with the logarithm of the cluster size rather than its diameter.
    Labels only fall and always name a cell of the same cluster, so they settle on the
    cluster's least cell id. The written cells are counted once, and the label table is
    broadcast while the count is within MAX_BROADCAST_CELLS (a fixed map grid always
    is). The cells, their edges and each round are
    written under `folder` (default: a fresh folder in the shared checkpoint directory),
    which cuts the lineage; rounds repeat until a round moves no label.
    """
    from crimelens.workspace import run_folder

    spark = cells.sparkSession
    folder = folder or run_folder(spark, "connected_cells")
    base_path, edges_path = f"{folder}/cells", f"{folder}/edges"
    cells.select("cell_x", "cell_y", "n").write.parquet(base_path)
    base = spark.read.parquet(base_path)
    count, low, high = base.agg(F.count(F.lit(1)), F.min("cell_y"), F.max("cell_y")).first()
    if count and not 0 <= low <= high < 100:
        raise ValueError("cell ids are cell_x * 100 + cell_y: cell_y must lie between 0 and 99")
    fits = count <= MAX_BROADCAST_CELLS
    _neighbour_edges(base, fits).write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)

    schema = "cell_x int, cell_y int, label int, moved boolean"

    def save(df: DataFrame, round_no: int) -> DataFrame:
        path = f"{folder}/round={round_no}"
        df.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    labels = save(base.select("cell_x", "cell_y",
                              (F.col("cell_x") * 100 + F.col("cell_y")).cast("int").alias("label"),
                              F.lit(True).alias("moved")), 0)
    for round_no in range(1, max_rounds + 1):
        labels = save(_hook(labels, edges, jumps, fits), round_no)
        if labels.where("moved").limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"cells still move after {max_rounds} rounds")
    sized = labels.join(base, ["cell_x", "cell_y"])
    stats = sized.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_cells"), F.sum("n").alias("cluster_n"))
    return (sized.join(stats, "label")
            .select("cell_x", "cell_y", "n", F.col("label").alias("cluster_id"), "cluster_cells",
                    F.col("cluster_n").cast("bigint")))
