"""Small synthetic datasets that conform to the table schemas but are full of edge cases."""

from __future__ import annotations

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.sources.tables import SCHEMAS

IDS = [-(2**63), -7, -1, 0, 1, 2**53 + 1, 2**63 - 1, *range(100, 130)]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 23),
]
BATCH_IDS = [-3, 0, 40]
MALFORMED_LINES = [
    "",
    " \t",
    "x,y",
    "1;2",
    '"1",2',
    "1,,2",
    "1,2,NaN",
    "再測定 𝟙",
    f"{2**63},1,1e999",
]
TAGS = [None, "", "a", "A", " a", "～", "😀"]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for every table with extreme IDs, exact ties, nulls and one-third duplicates."""
    rng = random.Random(11)
    choice = rng.choice

    def sample_rows(count, *domains):
        sampled = [tuple(map(choice, domains)) for _ in range(count)]
        return rng.sample(sampled + [sampled[-1]] * (count // 2), count + count // 2)

    def add_ids(rows):
        return [(7 * i - 50, *row) for i, row in enumerate(rows)][::-1]

    def sample_lines(count, *domains):
        lines = [
            ",".join(map(str, row)) for row in sample_rows(count, *domains)
        ] + MALFORMED_LINES
        return rng.sample(lines, len(lines))

    def add_redeliveries(feed):
        return feed + feed[:10] + [feed[0]] * 30

    coords = [*NON_FINITE_VALUES, -0.0, *[n / 2 for n in range(-6, 7)] * 3]
    centroid_coords = [float(n) for n in range(-3, 4)]
    indices = [None, *IDS[:14]]
    values = [*NON_FINITE_VALUES, *[n / 4 for n in range(-12, 13)]]
    vectors = [[float(rng.randint(-2, 2)) for _ in range(64)] for _ in range(30)]
    vectors += [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *[[non_finite] + [1.0] * 63 for non_finite in NON_FINITE_VALUES],
    ]
    files = ["a.txt", "", "b/c d=é"]
    centroid_sets = ["main", "k4", "k25", "fine", "FINE", "it's", ""]
    return {
        "point_lines": add_ids(
            (choice(files), line) for line in sample_lines(60, coords, coords)
        ),
        "centroid_lines": add_ids(
            (line,) for line in sample_lines(8, centroid_coords, centroid_coords)
        ),
        "graph_lines": add_ids(
            (choice(files), line) for line in sample_lines(40, IDS, IDS, ["", *IDS])
        ),
        "matrix_lines": add_ids(
            (choice("MMMNNNm"), choice(files), line)
            for line in sample_lines(120, indices, indices, values)
        ),
        "points": add_ids(
            sample_rows(
                200, coords, coords, [None, *IDS[:4]], TIMESTAMPS, BATCH_IDS, TAGS
            )
        ),
        "centroids": add_ids(
            sample_rows(
                50,
                centroid_sets,
                [*centroid_coords, math.nan],
                [*centroid_coords, 900.0],
            )
        ),
        "embeddings": add_ids(sample_rows(60, vectors)),
        "edges": sample_rows(70, IDS, [None, None, None, *IDS, 900, 901]),
        "roots": [(root,) for root in (*IDS[:5], 0, 900, 999)],
        "edge_changes": add_redeliveries(
            add_ids(
                sample_rows(
                    150,
                    indices,
                    indices,
                    [None, True, False, False],
                    TIMESTAMPS,
                    BATCH_IDS,
                )
            )
        ),
        "matrix_m": sample_rows(120, indices, indices, values),
        "matrix_n": sample_rows(60, indices, indices, values),
        "matrix_updates": add_redeliveries(
            add_ids(sample_rows(80, indices, indices, values, TIMESTAMPS, BATCH_IDS))
        ),
    }


def make_planted_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows plus tagged blobs, communities and a low-rank matrix to recover."""
    rng = random.Random(12)
    tables = make_edge_case_rows()

    blobs = [(rng.uniform(-20, 20), rng.uniform(-20, 20), tag) for tag in TAGS * 2]
    for point_id in range(10**12, 10**12 + 1500):
        x, y, tag = rng.choice(blobs)
        position = rng.gauss(x, 1), rng.gauss(y, 1)
        tables["points"].append(
            (point_id, *position, None, None, rng.choice(BATCH_IDS), tag)
        )

    for vertex in range(1000, 1400):
        community = range(vertex - vertex % 25, vertex - vertex % 25 + 25)
        tables["edges"] += [
            (vertex, neighbor) for neighbor in rng.choices(community, k=6)
        ]
        tables["edges"].append((vertex, rng.choice([2**62, rng.randrange(1000, 1400)])))

    weights = [rng.gauss(1, 1) for _ in range(90)]
    cells = [
        (i, j) for i in range(90) for j in range(40) if j == 0 or rng.random() < 0.4
    ]
    tables["matrix_m"] += [
        (i << 33, 90 + j, 3 * weights[i] * weights[-j]) for i, j in cells
    ]
    return tables


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
