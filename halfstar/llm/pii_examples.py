"""Generate annotated training examples for the span classifier when a corpus has no annotations.

All PII is synthetic: Spark fills the templates below with pseudo-random characters and inserts the
values into passages sampled from the corpus. The corpus also supplies hard negatives: hashes, part
numbers and other codes that the loose patterns also match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_replace,
    regexp_substr,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from halfstar.llm.pii_patterns import CONTEXT_CHARS, CUES, NON_PII_CUES, PII_KINDS

N_FOLDS = 4

# The character set for each template placeholder.
_ALPHABETS = {
    "#": "0123456789",
    "!": "123456789",
    "^": "0123456789abcdef",
    "~": "aeioubcdghklmnrst",
    "&": "éñüöçß",
}
# PII formats that are recognisable without context.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        "~~~~.##@~~~~#.example.com",
        "~~&~~.~~~~~@example.org",
        "&~~.##@~~~~#.example.com",
        "~'~~~~@example.net",
        "~~~~ [at] example [dot] com",
        "~~~~.~~~(at)example.org",
        "~~~~~ at example dot com",
        "~~~~~ @ example.net",
    ),
    "ip": (
        "2001:db8:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "2001:db8::^^^^",
        "fe80::^^^^:^^^:^^^^:^^^^",
        "2001:db8:^^^::^^:^",
        "1##[.]##[.]#[.]1##",
        "!#(.)1##(.)##(.)##",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
        "4###############",
    ),
    "phone": (
        "(###) ###-####",
        "!##-###-####",
        "!##.###.####",
        "0! ## ## ## ##",
        "0!# #### ####",
        "0!# ########",
        "0!##/#######",
        "(0!#) #### ####",
        "+! (###) ###-####",
        "+!# ### ########",
        "+!# (0)## #### ####",
        "+!# # ## ## ## ##",
        "+!-###-###-####",
    ),
}
# Formats that count as PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~@~~~~~~",),
    "ip": ("::^^^^",),
    "card": ("4############", "3##############", "6##################"),
    "phone": ("!#########", "!##-####", "!## ### ###", "!## ### ####", "0##########"),
}
# Dates, times, amounts, versions and codes that the loose patterns also match.
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0!-1#",
    "1#.0!.19##",
    "1#/0!/20##",
    "19##-20##",
    "19## 19## 20## 20##",
    "1#:3#:4#",
    "20##-0!-2# 1#:2#",
    "^^:^^:^^:^^:^^:^^",
    "~~~::^^^",
    "!.##",
    "!##.##",
    "!#",
    "!##",
    "!###",
    "!####",
    "!######",
    "! ### ###",
    "!#.###.###",
    "978-#-###-#####-#",
    "!.##.####",
    "$!######",
    "0.################",
    "^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^^",
    "~~################~",
    "^^^^^^^^-####-####-####-^^^^^^^^^^^^",
    "!#################### bytes",
    "~~~~@!.#",
    "/~~~~/################/",
    "!##.###.###.###.###",
    "!############### bytes",
    "+!#",
    "+!##.##",
    "+!### ###",
)
# Table rows and other sequences of adjacent but separate numbers.
_NUMBER_LIST_TEMPLATES = (
    "!000 !000 !000 !000",
    "!#00 !#00 !#00 !#00",
    "!### !000 !#00 !#00",
    "!### !### !###",
    "!## !## !###",
    "!# !## !## !##",
    "!# !# !# !# !#",
    "!## !### !###",
    "!# !# !##",
    "!#### !####",
)
_FILLERS = (
    "",
    "and so ",
    "It was the ",
    "see below.\n",
    "de la ",
    "yes, ",
    "| ",
    '"',
    "55-0142 ",
)
_CUE_CONNECTORS = (" ", ": ", " is ", " no. ", " number ", " = ")
_SUFFIXES = (
    "",
    ".",
    ", and",
    " for now",
    "\nNext",
    "!! ",
    ") ",
    " | ",
    "*** ",
    '"',
    " 1.2.3.4",
)
# An ASCII alphanumeric token containing a digit, then letters, then another digit.
_CODE_PATTERN = (
    r"(?<![\w.@:+-])(?=\w{0,60}[0-9][a-zA-Z]{1,60}+[0-9])\w{3,64}+(?![\w@:]|[.-]\w)"
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 8_000, max_passages: int = 1_000
) -> DataFrame:
    """Generate ``text, spans, fold`` rows, each containing synthetic PII or a hard negative.

    Context comes from at most ``max_passages`` distinct texts of ``docs``, sampled by hash. If
    there are none, values get no corpus context. No two folds share a format or a passage.
    """
    passages = _sample_passages(docs, max_passages)
    codes = sorted({passage.code for passage in passages if passage.code})
    cases = [
        (None, _HARD_NEGATIVE_TEMPLATES, cues)
        for cues in (None, None, None, None, NON_PII_CUES)
    ]
    cases += [(None, _NUMBER_LIST_TEMPLATES, None)] * 2 + [
        (None, codes or _HARD_NEGATIVE_TEMPLATES, None)
    ]
    for kind in PII_KINDS:
        distinctive = _DISTINCTIVE_TEMPLATES[kind]
        ambiguous = _AMBIGUOUS_TEMPLATES[kind]
        cases += [
            (kind, distinctive, None),
            (kind, distinctive + ambiguous, CUES[kind]),
        ]
        cases += [(None, ambiguous, None)]
    for kind in ("card", "phone"):
        cases += [
            (kind, _DISTINCTIVE_TEMPLATES[kind], None),
            (kind, _AMBIGUOUS_TEMPLATES[kind], CUES[kind]),
        ]
        cases += [
            (
                None,
                _DISTINCTIVE_TEMPLATES[kind] + _AMBIGUOUS_TEMPLATES[kind],
                NON_PII_CUES,
            )
        ]

    def sample_case(
        kind: str | None, templates: Sequence[str], cues: Sequence[str] | None
    ) -> Column:
        cue = (
            concat(_pick_by_hash(cues, "cue"), _pick_by_hash(_CUE_CONNECTORS, "link"))
            if cues
            else lit("")
        )
        prefix = concat(_pick_by_hash(_FILLERS, "filler"), cue)
        return array(
            lit(kind).cast("string"), prefix, _pick_by_hash(templates, "template")
        )

    case = array(*[sample_case(*case) for case in cases])[col("id") % len(cases)]
    cases_df = docs.sparkSession.range(n_examples, numPartitions=4).withColumn(
        "case", case
    )
    kind, prefix, template = (col("case")[i] for i in range(3))
    fold = pmod(xxhash64(template), lit(N_FOLDS))
    index_in_fold = pmod(xxhash64("id"), lit(max(len(passages) // N_FOLDS, 1)))
    before, after = (
        get(
            _string_array([passage[side] for passage in passages]),
            (index_in_fold * N_FOLDS + fold).cast("int"),
        )
        for side in ("before", "after")
    )
    prefix = concat_ws(" ", before, prefix)
    suffix = concat_ws(" ", _pick_by_hash(_SUFFIXES, "ending"), after)
    examples_df = cases_df.withColumns(
        {"kind": kind, "lead": prefix, "value": _fill_template(template)}
    )
    span = expr("struct(kind, length(lead) AS start, length(lead || value) AS end)")
    return examples_df.select(
        concat("lead", "value", suffix).alias("text"),
        F.filter(array(span), lambda span: span["kind"].isNotNull()).alias("spans"),
        fold.alias("fold"),
    )


def _sample_passages(docs: DataFrame, limit: int) -> list[Row]:
    """Sample texts for the words ``before`` and ``after`` one offset, and the first ``code``.

    Words that would need their own annotation, or change the inserted value's label, are removed.
    """
    text_hash = xxhash64("text")
    text = make_valid_utf8("text")
    cue_pattern = "|".join(
        cue for cues in (*CUES.values(), NON_PII_CUES) for cue in cues
    )

    def extract_context(start: Column) -> Column:
        snippet = substring(text, start.cast("int"), CONTEXT_CHARS)
        whole_words = regexp_replace(snippet, r"^\S+|\S+\z", "")
        return regexp_replace(
            whole_words, rf"(?iU)\S*[0-9@:\x00]\S*|\b(?:{cue_pattern})\b", ""
        )

    start = 1 + pmod(text_hash, greatest(length(text) - 2 * CONTEXT_CHARS, lit(1)))
    # Prefilter so only about 2 * limit rows reach the single task that picks the lowest hashes.
    passes_prefilter = (text_hash / 2.0**64 + 0.5) * docs.count() <= 2 * limit
    passages = docs.filter(passes_prefilter & (col("text") != "")).select(
        text_hash.alias("draw"),
        extract_context(start).alias("before"),
        extract_context(start + CONTEXT_CHARS).alias("after"),
        regexp_substr(text, lit(_CODE_PATTERN)).alias("code"),
    )
    return passages.distinct().orderBy("draw").take(limit)


def _string_array(values: Sequence[str]) -> Column:
    # Splitting a single literal is much faster to build than one literal per value.
    return split(lit("\0".join(values)), "\0")


def _pick_by_hash(options: Sequence[str], seed: Column | str) -> Column:
    return _string_array(options)[pmod(xxhash64("id", lit(seed)), lit(len(options)))]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, position: Column) -> Column:
        replacements = [
            when(char == key, _pick_by_hash(alphabet, position))
            for key, alphabet in _ALPHABETS.items()
        ]
        return coalesce(*replacements, char)

    return array_join(transform(split(template, ""), fill_placeholder), "")
