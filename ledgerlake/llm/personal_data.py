"""Personal data: fixed patterns for well-known kinds, and identifiers learnt from their contexts.

E-mail and IP addresses, card and phone numbers have a form of their own.  They
are the seeds: the words around them are lexical patterns, and what else stands
next to such words is scored in turn.  A pattern is as good as its instances, an
instance as good as its patterns.  Identifiers in good patterns are reported too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import small_or_not, stored

# What each kind looks like.  A match starts where a run of its characters starts, or
# where the last match ended; other starts could only give part of the same match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold to be searched for a kind at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# Any word with three digits in a row may be an identifier.
CANDIDATE = r"(?<![\p{L}\p{N}_-])[\p{L}\p{N}_-]*[0-9]{3}[\p{L}\p{N}_-]*+"
SPAN = "array<struct<start:long,end:long,value:string>>"
# A text is read in chunks of so many code points, and numbers are added up in blocks of so many.
CHUNK, STEP = 512, 64
CHUNKS = f"regexp_extract_all(text, '(?s).{{1,{CHUNK}}}', 0)"


def _with(name: str, value: str, body: str) -> str:
    """``body``, in which ``name`` stands for ``value``, worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _before(values: str, merge: str) -> str:
    """What ``merge`` (of ``a`` and ``x``) makes of all numbers before each one, from 0.

    Numbers are merged by blocks first, so that an array of 100,000 takes few steps for each.
    """

    def merged(part: str, start: str = "0L") -> str:
        return f"aggregate({part}, {start}, (a, x) -> {merge})"

    blocks = f"transform(sequence(0, int(size(v) div {STEP})), b -> {merged(f'slice(v, b * {STEP} + 1, {STEP})')})"
    bases = f"transform(blocks, (x, b) -> {merged('slice(blocks, 1, b)')})"
    each = merged(f"slice(v, i - i % {STEP} + 1, i % {STEP})", f"bases[int(i div {STEP})]")
    return _with("v", values, _with("blocks", blocks, _with("bases", bases, f"transform(v, (x, i) -> {each})")))


def _piece(start: str, end: str) -> str:
    """The text from ``start`` to ``end``, read from its ``chunks`` without counting from the beginning."""
    first, last = f"int(({start}) div {CHUNK})", f"int(({end}) div {CHUNK})"
    near = f"array_join(slice(chunks, {first} + 1, {last} - {first} + 1), '')"
    return f"substring({near}, int(({start}) % {CHUNK} + 1), int(({end}) - ({start})))"


def _spans(pattern: str, hint: str) -> Column:
    """Start and end (in code points, end exclusive) and text of each match in ``text``."""
    quoted, marked = ("'" + p.replace("\\", "\\\\").replace("'", "\\'") + "'" for p in (pattern, hint))
    found = f"""zip_with(split(text, {quoted}, -1), regexp_extract_all(text, {quoted}, 0), (gap, value) ->
        struct(length(gap) as gap, coalesce(length(value), 0) as size, value as value))"""
    placed = "transform(all, (y, i) -> struct(sums[i] + y.gap as start, sums[i] + y.gap + y.size as end, y.value as value))"
    sums = _before("transform(all, y -> bigint(y.gap + y.size))", "a + x")
    matches = f"filter({_with('all', found, _with('sums', sums, placed))}, y -> y.value is not null)"
    return F.expr(f"if(text rlike {marked}, {matches}, array())").cast(SPAN)


def _apart(spans: str, others: str) -> Column:
    """Those of ``spans`` that overlap none of ``others``, which are looked through by blocks in order of their starts."""
    side = "int(ceil(sqrt(size(o))))"
    blocks = f"""transform(sequence(0, int((size(o) - 1) div {side})), b -> {_with('part', f'slice(o, b * {side} + 1, {side})',
        'struct(part[0].start as start, array_max(transform(part, y -> y.end)) as end, part as part)')})"""
    meets = "exists(blocks, b -> x.start < b.end and b.start < x.end and exists(b.part, y -> x.start < y.end and y.start < x.end))"
    kept = _with("blocks", blocks, f"filter({spans}, x -> not {meets})")
    return F.expr(_with("o", f"array_sort({others})", f"if(size(o) = 0 or size({spans}) = 0, {spans}, {kept})"))


def _valid(kind: str, spans: Column) -> Column:
    digits = "regexp_replace(x.value, '[^0-9]', '')"
    luhn = (
        f"aggregate(transform(split(reverse({digits}), ''), (c, i) -> if(i % 2 = 0, int(c),"
        " (2 * int(c)) div 10 + (2 * int(c)) % 10)), 0L, (a, b) -> a + b) % 10 = 0"
    )
    test = {
        "email": "true",
        "ip": r"forall(split(x.value, '\\.'), p -> length(ltrim('0', p)) < 4 and int(right(p, 3)) <= 255)",
        "card": luhn,
        "phone": f"length({digits}) between 8 and 15",
    }[kind]
    return F.expr(f"filter({spans}, x -> {test})")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` as ``row``, with a number, its text, and arrays of spans by kind and of ``candidates``."""
    text, number = F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row_no")
    rows = documents.select(F.struct("*").alias("row"), text, number)
    rows = rows.withColumns({kind: _spans(PATTERNS[kind], HINTS[kind]) for kind in PATTERNS})
    rows = rows.withColumns({kind: _valid(kind, kind) for kind in PATTERNS})
    rows = rows.withColumn("candidates", _spans(CANDIDATE, "[0-9]{3}"))
    return rows.withColumn("candidates", _apart("candidates", f"concat({', '.join(PATTERNS)})"))


def _with_context(kind: str) -> Column:
    """Each span of a kind with its patterns, in lower case: two words before it, the label before it, two words after it.

    The label is one word with its punctuation.  A pattern that the text has no words for is left out.
    """
    before = f"lower({_piece('greatest(x.start - 60, 0)', 'x.start')})"
    after = f"lower({_piece('x.end', 'x.end + 60')})"
    found = {
        "words": rf"regexp_replace(regexp_extract({before}, '(\\p{{L}}+\\P{{L}}+\\p{{L}}+)\\P{{L}}*$', 1), '\\P{{L}}+', ' ')",
        "label": rf"regexp_replace(regexp_extract({before}, '(\\p{{L}}+[^\\p{{L}}\\p{{N}}]*)$', 1), '\\s+', '')",
        "after": rf"regexp_replace(regexp_extract({after}, '^\\P{{L}}*(\\p{{L}}+\\P{{L}}+\\p{{L}}+)', 1), '\\P{{L}}+', ' ')",
    }
    patterns = ", ".join(f"struct('{side}' as side, {words} as words)" for side, words in found.items())
    patterns = f"filter(array({patterns}), p -> p.words != '')"
    return F.expr(f"transform({kind}, x -> struct('{kind}' as kind, x.start, x.end, x.value, {patterns} as patterns))")


def score_patterns(edges: DataFrame, rounds: int = 3, least_support: int = 3) -> DataFrame:
    """``pattern`` and ``confidence`` from the graph of patterns and instances.

    ``edges`` has ``pattern``, ``instance`` and ``seed`` (whether the instance is known).  A
    seed scores 1.  Each round, a pattern scores the mean of its instances, less for
    few of them, and another instance scores as if its patterns were independent
    witnesses.  Patterns with fewer than ``least_support`` seeds score 0.
    """
    edges = stored(edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "edges")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    patterns = None
    for _ in range(rounds):
        patterns = stored(
            scored.groupBy("pattern")
            .agg(
                F.when(F.sum(F.col("seed").cast("int")) >= least_support, F.sum("score") / (F.count("*") + 0.3))
                .otherwise(0.0)
                .alias("confidence")
            ),
            "patterns",
        )
        instances = (
            edges.where("not seed")
            .join(patterns, "pattern")
            .groupBy("instance")
            .agg((1 - F.exp(F.sum(F.log(1.000001 - F.col("confidence"))))).alias("found"))
        )
        scored = edges.join(instances, "instance", "left").withColumn(
            "score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("found", F.lit(0.0)))
        )
    return patterns


def _main_kind(marks: DataFrame) -> DataFrame:
    """``pattern`` and the ``share`` of its most frequent kind among its seeds.

    A label names one kind of value.  A word like "the" stands before all kinds and says nothing.
    """
    kinds = marks.where("kind != 'candidates'").groupBy("pattern", "kind").agg(F.count_distinct("value").alias("n"))
    return kinds.groupBy("pattern").agg((F.max("n") / F.sum("n")).alias("share"))


def detect_personal_data(documents: DataFrame, least_confidence: float = 0.8) -> DataFrame:
    """``documents`` with ``spans``: kind, start and end of all personal data in each text.

    Kinds are ``email``, ``ip``, ``card``, ``phone``, in this order, and ``id`` for what only
    its context gives away.  Null texts count as empty; every row stays.
    """
    kinds = [*PATTERNS, "candidates"]
    rows = find_personal_data(documents)
    marked = " or ".join(f"size({kind}) > 0" for kind in kinds)
    rows = rows.withColumn("chunks", F.expr(f"if({marked}, {CHUNKS}, array())"))
    rows = stored(rows.select("row", "row_no", F.concat(*map(_with_context, kinds)).alias("marks")), "spans")
    marks = rows.where(F.size("marks") > 0).select("row_no", F.inline("marks"))
    marks = marks.select("row_no", "kind", "start", "end", "value", F.explode("patterns").alias("pattern"))
    # Words before a value and its label overlap, so they are no independent witnesses: each side is scored on its own.
    edges = marks.select(
        "pattern", F.struct("pattern.side", "value").alias("instance"), (F.col("kind") != "candidates").alias("seed")
    )
    good = score_patterns(edges).where(F.col("confidence") >= least_confidence)
    good = good.join(_main_kind(marks), "pattern").where((F.col("pattern.side") == "words") | (F.col("share") >= least_confidence))
    good = stored(good.select("pattern"), "good")
    learnt = (
        marks.where("kind = 'candidates'")
        .join(small_or_not(good), "pattern", "left_semi")
        .groupBy("row_no")
        .agg(F.array_sort(F.collect_set(F.struct(F.lit("id").alias("kind"), "start", "end"))).alias("learnt"))
    )
    base = F.expr("transform(filter(marks, x -> x.kind != 'candidates'), x -> struct(x.kind, x.start, x.end))")
    columns = [F.col(f"row.`{c}`") for c in documents.columns if c != "spans"]
    spans = F.concat(base, F.coalesce("learnt", F.array().cast("array<struct<kind:string,start:long,end:long>>")))
    # A row of learnt spans has any length, so only their size in bytes may decide how they are joined.
    return rows.join(stored(learnt, "learnt"), "row_no", "left").select(*columns, spans.alias("spans"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data in ``text`` replaced by its kind in brackets."""
    others = [c for c in documents.columns if c != "text"]
    whole = documents.select(F.struct(*others).alias("whole"), "text")
    found = detect_personal_data(whole)
    found = found.withColumn("chunks", F.expr(f"if(size(spans) > 0, {CHUNKS}, array())"))
    marks = "array_sort(transform(spans, s -> struct(s.start, s.end, s.kind)))"
    # How far the spans before each one reach.
    done = _before("transform(marks, s -> s.end)", "greatest(a, x)")
    part = f"if(s.end <= done[i], '', concat({_piece('done[i]', 'greatest(s.start, done[i])')}, '[', upper(s.kind), ']'))"
    rest = _piece("array_max(done_to)", "bigint(length(text))")
    whole_text = f"concat(array_join(transform(marks, (s, i) -> {part}), ''), {_with('done_to', 'transform(marks, s -> s.end)', rest)})"
    text = F.expr(_with("marks", marks, _with("done", done, whole_text)))
    changed = F.when(F.size("spans") > 0, text).otherwise(F.col("text")).alias("text")
    return found.select(*[changed if c == "text" else F.col(f"whole.`{c}`") for c in documents.columns])
