from pyspark.sql import functions as F

from trisketch.functions.hashing import Coloring, PolyHash, SketchSpec, fold_id
from trisketch.functions.parsing import parse_edge_line, parse_item_line
from trisketch.functions.stats import median_of


def test_affine_coloring_matches_formula(spark):
    ids = [-5, 0, 1, 8190, 8191, 2**62 + 3, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(i,) for i in ids], "u bigint")
    c = Coloring.affine(4, 1237, 4321)
    got = dict(df.select("u", c(F.col("u")).alias("c")).collect())
    for u in ids:
        assert got[u] == ((1237 * (u % 8191) + 4321) % 8191) % 4


def test_poly_hash_horner(spark):
    h = PolyHash((48271, 69621, 16807, 39373))
    p = 2**31 - 1
    xs = [0, 1, 2, 1729, 20000, -7, 2**40 + 5]
    df = spark.createDataFrame([(x,) for x in xs], "x bigint")
    got = dict(df.select("x", h(F.col("x")).alias("h")).collect())
    for x in xs:
        acc = 0
        for c in h.coeffs:
            acc = (acc * (x % p) + c) % p
        assert got[x] == acc


def test_fold_keeps_small_ids_and_separates_multiples_of_p(spark):
    p = 2**31 - 1
    df = spark.createDataFrame([(5,), (5 + p,), (2**30 - 1,)], "x bigint")
    got = [r[0] for r in df.select(fold_id(F.col("x"), p, (12345, 67890))).collect()]
    assert got[0] == 5 and got[2] == 2**30 - 1 and got[1] != 5


def test_seeded_specs_are_reproducible():
    assert SketchSpec.seeded(5, 64, 3) == SketchSpec.seeded(5, 64, 3)
    assert SketchSpec.seeded(5, 64, 3) != SketchSpec.seeded(5, 64, 4)
    assert SketchSpec.from_json(SketchSpec.standard(32).to_json()) == SketchSpec.standard(32)


def test_item_line_parsing(spark):
    # Made-up raw lines covering every accepted and rejected form.
    cases = {
        "42": 42, " 7\r": 7, "+007": 7, "-12": -12, "\t3 ": 3, "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63), "": None, "   ": None, "abc": None, "1.5": None, "1e3": None,
        "0x1F": None, "1_000": None, "٤٢": None, "１２": None, "12 34": None, "12abc": None,
        "9223372036854775808": None, "+": None, "--1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["item"] for r in df.select("line", *parse_item_line("line")).collect()}
    assert got == cases


def test_edge_line_parsing(spark):
    # Made-up edge-list lines: good forms, extra fields, and bad forms.
    cases = {
        "1,2": (1, 2, False), " 2 , 3 ": (2, 3, False), "1,3,99": (1, 3, True), "4,5,junk,more": (4, 5, True),
        "7,7\r": (7, 7, False), "-5,9223372036854775807": (-5, 2**63 - 1, False),
        "": None, "1": None, "src,dst": None, "1.5,2": None, "0x1,2": None, "1_0,2": None, "1;2": None,
        "# comment": None, "1 2": None, "99999999999999999999,1": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    rows = df.select("line", *parse_edge_line("line")).collect()
    for r in rows:
        want = cases[r["line"]]
        if want is None:
            assert not r["good"] and r["src"] is None and r["dst"] is None
        else:
            assert r["good"] and (r["src"], r["dst"], r["extra"]) == want


def test_median_of_small_arrays(spark):
    df = spark.createDataFrame([([3, 1, 2],), ([-1, 0],), ([5, -6],), ([4, 9, -2, 7],)], "v array<bigint>")
    got = [r[0] for r in df.select(F.when(F.size("v") == 3, median_of(F.col("v"), 3))
                                    .when(F.size("v") == 2, median_of(F.col("v"), 2))
                                    .otherwise(median_of(F.col("v"), 4))).collect()]
    assert got == [2, 0, 0, 5]


def _python_integer(text):
    """The integer a field denotes under the line rule, or None."""
    if text is None:
        return None
    t = text.strip(" \t\r")
    body = t[1:] if t[:1] in "+-" else t
    if not body or any(c not in "0123456789" for c in body):
        return None
    value = int(t)
    return value if -(2**63) <= value < 2**63 else None


def test_integer_rule_matches_a_brute_force_parser(spark):
    import random

    rnd = random.Random(2024)
    pieces = ["0", "7", "42", "+", "-", " ", "\t", "\r", ",", "x", ".", "e", "_", "٣", "１",
              "9223372036854775807", "9223372036854775808", "00000000000000000000001"]
    # Made-up lines mixing every accepted and rejected form.
    lines = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["item"] for r in df.select("i", *parse_item_line("line")).collect()}
    assert got == {i: _python_integer(s) for i, s in enumerate(lines)}
    edges = {r["i"]: (r["src"], r["dst"]) for r in df.select("i", *parse_edge_line("line")).collect()}
    for i, s in enumerate(lines):
        fields = s.split(",", 2)
        a = _python_integer(fields[0])
        b = _python_integer(fields[1]) if len(fields) >= 2 else None
        assert edges[i] == ((a, b) if a is not None and b is not None else (None, None)), s
