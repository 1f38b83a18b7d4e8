"""Find license notices in texts: MinHash bands retrieve templates, shingle containment verifies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlens.llm.notices import known_notices
from quarterlens.llm.scratch import stored

WIDTH = 5
# One MinHash value is a band. A window has at most five times as many shingles as a
# notice that it holds whole, and seven times as many as are shared if a fifth of the notice
# differs. Such a notice is missed with a probability of (6/7) ** 64, one in 20,000.
BANDS = 64


def _hashes(text) -> Column:
    """XXH64 of each word: letters and digits, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingles(words: Column, width: int = WIDTH) -> Column:
    """XXH64 of each run of ``width`` words; an empty list if there are fewer words."""
    count = F.greatest(F.size(words) - width + 1, F.lit(0))
    return F.transform(F.slice(words, 1, count),
                       lambda _, i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))


def _least(shingles: Column) -> Column:
    """For each band the smallest (hash, shingle) under that band's hash function."""
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda band: F.array_min(F.transform(
        shingles, lambda s: F.struct(F.xxhash64(s, band).alias("value"), s.alias("shingle")))))


def notices(spark) -> DataFrame:
    """The known notices: (template_id, license, notice, share)."""
    return spark.createDataFrame([(i, *n) for i, n in enumerate(known_notices())],
                                 "template_id int, license string, notice string, share double")


def _shaped(templates: DataFrame) -> DataFrame:
    """Templates with their different shingles, and half the length of the windows they are sought in.

    A notice under ``WIDTH`` words is one shingle of all its words, sought in windows of one shingle (0).
    """
    words = F.col("words")
    short = F.size(words) < WIDTH
    shingles = F.when(~short, _shingles(words))
    for width in range(1, WIDTH):
        shingles = shingles.when(F.size(words) == width, _shingles(words, width))
    room = F.pow(F.lit(2), F.ceil(F.log2(F.size("wanted") * 1.25))).cast("int")
    return (templates.withColumn("words", _hashes("notice")).where(F.size(words) > 0)
            .withColumn("wanted", F.array_distinct(shingles))
            .select("template_id", "license", "share", "wanted", F.least(F.size(words), F.lit(WIDTH)).alias("width"),
                    F.when(short, 0).otherwise(room).alias("half"), _least(F.col("wanted")).alias("least")))


def _places(shingles: Column, known: list[int]) -> Column:
    return F.filter(F.transform(shingles, lambda s, i: F.when(s.isin(known), i)), lambda i: i.isNotNull())


def _window(half: int, start: Column, shingles: Column) -> Column:
    return F.struct(F.lit(half).alias("half"), start.cast("int").alias("start"), shingles.alias("shingles"))


def _windows(half: int, places: Column, known: list[int]) -> Column:
    """The windows of 2 * ``half`` shingles, one every ``half``, that hold one of ``known``."""
    shingles = F.col("shingles")
    own = F.filter(places, lambda i: F.get(shingles, i).isin(known))
    numbers = F.flatten(F.transform(own, lambda i: F.array(F.floor(i / half) - 1, F.floor(i / half))))
    return F.transform(F.array_distinct(F.filter(numbers, lambda k: k >= 0)), lambda k: _window(
        half, k * half, F.slice(shingles, (k * half + 1).cast("int"), 2 * half)))


def scan(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, template_id, license, containment, first_word) for each notice that a text holds.

    Texts are cut into overlapping windows of a few lengths, each for the
    notices of about a fifth to two fifths of it, so that a notice lies whole in one of them. A window and
    a template are compared if their smallest shingles agree in a band. As the templates' smallest
    shingles are known, only windows with one of them can agree in any band, and
    only these are written down and hashed; each text is split once. A
    candidate is a match if the window holds at least the template's ``share`` of
    its different shingles; ``first_word`` is the place of the first shared one.

    ``templates`` is a small table (template_id, license, notice, share) that is broadcast.
    Texts without a match, null and empty ones too, give no row; rows that
    repeat an id count as one text. Long texts are read whole, in time proportional to their length.
    """
    shaped = _shaped(templates)
    known: dict[tuple[int, int], list[int]] = {}
    for row in shaped.select("width", "half", F.explode(F.array_distinct("least.shingle"))).collect():
        known.setdefault((row[0], row[1]), []).append(row[2])
    long = {half: values for (width, half), values in known.items() if half}
    every = [value for values in long.values() for value in values]
    rows = (docs.select(F.col(id_col).alias("doc_id"), _hashes(F.col(text_col)).alias("words"))
            .where(F.size("words") > 0).withColumn("shingles", _shingles(F.col("words")))
            .withColumn("places", _places(F.col("shingles"), every)))
    found = [_windows(half, F.col("places"), values) for half, values in long.items()]
    for (width, half), values in known.items():
        if not half:
            runs = F.transform(_shingles(F.col("words"), width), lambda s, i: F.when(
                s.isin(values), _window(0, i, F.array(s))))
            found.append(F.filter(runs, lambda window: window.isNotNull()))
    if not found:
        found = [F.array(_window(0, F.lit(0), F.col("shingles")))]
    windows = stored(rows.select("doc_id", F.inline(F.concat(*found)))
                     .withColumn("window", F.monotonically_increasing_id()), "license-windows")
    keys = ["half", "band", "value"]
    bands = shaped.select("template_id", "half", F.posexplode("least.value").alias("band", "value"))
    candidates = (windows.select("window", "half", F.posexplode(_least(F.col("shingles"))["value"]).alias("band", "value"))
                  .join(F.broadcast(bands), keys).select("window", "template_id").distinct())
    shared = F.array_intersect("shingles", "wanted")
    return (windows.join(candidates, "window")
            .join(F.broadcast(shaped.select("template_id", "license", "share", "wanted")), "template_id")
            .withColumn("shared", shared).withColumn("part", F.size("shared") / F.size("wanted"))
            .where("part >= share").groupBy("doc_id", "template_id", "license")
            .agg(F.max("part").alias("containment"),
                 F.min(F.col("start") + F.array_position("shingles", F.get("shared", F.lit(0))).cast("int") - 1)
                 .alias("first_word")))
