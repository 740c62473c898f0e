"""Column profiles against plain counting, with long texts, ties and missing values."""

import collections
import random

from stationlake.operators.profile import profile_columns_from_cells


def test_profiles_equal_plain_counts(spark):
    draw = random.Random(6)
    start = "a note that is longer than any number "
    values = {
        "short": [str(draw.randint(1, 40)) for _ in range(500)],
        "notes": [start + str(k) for k in range(300, 0, -1)],  # all once: the smallest wins
        "mixed": [start + "b", start + "a", start[:32], "zz"] * 3 + [start + "a", start + "b", None],
        "head": [start[:32], start + "x"] * 4,
        "none": [None] * 5,
    }
    rows = [(name, v) for name, own in values.items() for v in own]
    cells = spark.createDataFrame(rows, "column_name string, value string").repartition(6)
    columns = spark.createDataFrame([(c,) for c in [*values, "absent"]], "column_name string")
    got = {r.column_name: (r["count"], r.unique, r.top, r.freq) for r in profile_columns_from_cells(cells, columns).collect()}
    want = {"absent": (0, 0, None, None), "none": (0, 0, None, None)}
    for name in ("short", "notes", "mixed", "head"):
        counts = collections.Counter(v for v in values[name] if v is not None)
        top = min(counts, key=lambda v: (-counts[v], v))
        want[name] = (sum(counts.values()), len(counts), top, counts[top])
    assert got == want
