"""Synthetic labelled sentences for training a detector when no annotated data is available.

All values are fictitious. In a template, # is a random digit, ~ a lowercase letter, ^ an uppercase
letter, % a hexadecimal digit and * any letter or digit.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from courtform.llm.pii.candidates import CONTEXT_KEYWORDS

_PLACEHOLDERS = {
    "#": digits,
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "%": digits + "abcdef",
    "*": ascii_letters + digits,
}

# Templates that are PII unless preceded by a non-PII keyword. Those under None are never PII.
_UNAMBIGUOUS_TEMPLATES = {
    "contact": (
        "~~~~~ [at] ~~~~~~ [dot] ~~~",
        "~~~.~~~~##(at)~~~~~.~~",
        "~~~~ at ~~~~~~~ dot ~~~",
        "~~~~~~ @ ~~~~~.~~~",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
    "account": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
        "^^## #### #### #### #### ##",
        "^^##^^^^##############",
    ),
    "identity": ("###-##-####",),
    "device": (
        "2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%",
        "fe80::%%%%:%%%:%%%%",
        "0%:%%:%%:%%:%%:%%",
    ),
    "secret": ("AKIA^^#^^^^#^^^^^#^^", "ghp_#" + 35 * "*", "sk-#" + 31 * "*"),
    None: (
        "20##-0#-1#",
        "19##-1#-2# 1#:3#",
        "1#.0#.20##",
        "1#:3#:0#",
        "19##-20##",
        "# ### ###",
        "#.########",
        "#######.##",
        "## ## ### # ####",
        "978-#-###-#####-#",
        "##.#.#####.####",
        "~~~~_~~~~~~_##",
        "~~~/~~~~/20##/~~~~~",
        "^~~~~~~~#",
        "~~~~~ @~~~~~~",
        "## @ #.##",
        "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%",
        "###.##.###.###",
        "~~~~~~~-##",
    ),
}

# Templates that are PII only when preceded by a context keyword for their kind.
_CONTEXT_DEPENDENT_TEMPLATES = {
    "contact": ("##########", "###-####", "#### ####"),
    "account": ("########", "##########", "############"),
    "identity": ("#########", "### ## ####"),
    "secret": (
        "#" + 31 * "%",
        "#" + 39 * "%",
        "#" + 63 * "%",
        "^~~~~~~##",
        23 * "*" + "#",
    ),
}

_PREFIXES = ("", "^~~~ ~~ ", "~~~~~~, ~~~ ~~~~ ", "~~~~.\n", "~~ ~~~~~~~~ - ")
_SEPARATORS = (" ", ": ", " is ", " number ", ' = "', "=")
_SUFFIXES = ("", ".", " ~~~~ ~~~", ", ~~ ~~~~~.", '" ~~~', "\n^~~~", "! ~~~~")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and PII ``spans``, deterministic for a given ``seed``."""

    def choose(options: Column, *salts: Column | str) -> Column:
        row_hash = xxhash64("id", lit(seed), *(lit(salt) for salt in salts))
        return get(options, pmod(row_hash, size(options)).cast("int"))

    def fill_template(template: Column, salt: str) -> Column:
        def fill_placeholder(symbol: Column, i: Column) -> Column:
            return coalesce(choose(alphabets[symbol], salt, i), symbol)

        return array_join(transform(split(template, ""), fill_placeholder), "")

    char_arrays = (split(lit(alphabet), "") for alphabet in _PLACEHOLDERS.values())
    alphabets = map_from_arrays(lit(list(_PLACEHOLDERS)), array(*char_arrays))
    cases = split(
        lit("\n".join("\t".join(case) for case in _build_template_cases())), "\n"
    )
    kind, template, keywords = (col("case")[i] for i in range(3))
    context = concat(
        choose(split(keywords, ","), "cue"), choose(lit(list(_SEPARATORS)), "link")
    )
    prefix = concat(
        choose(lit(list(_PREFIXES)), "lead"),
        when(keywords == "", "").otherwise(context),
    )
    sentences = (
        spark.range(count)
        .withColumn("case", split(choose(cases, "case"), "\t"))
        .withColumn("lead", prefix)
    )
    start = length("lead")
    end = length("lead") + length(template)
    span = struct(kind.alias("kind"), start.alias("start"), end.alias("end"))
    text = fill_template(
        concat("lead", template, choose(lit(list(_SUFFIXES)), "tail")), "text"
    )
    return sentences.select(
        text.alias("text"), array_compact(array(when(kind != "", span))).alias("spans")
    )


def _build_template_cases() -> list[tuple[str, str, str]]:
    """Return (kind, template, comma-separated context keywords). Kind is empty for non-PII."""
    keywords = {kind: ",".join(words) for kind, words in CONTEXT_KEYWORDS.items()}
    cases = []
    for kind, templates in _UNAMBIGUOUS_TEMPLATES.items():
        for template in templates:
            cases += [
                (kind or "", template, ""),
                (kind or "", template, keywords[kind]),
            ]
            if kind and set(template) <= set("#-. "):
                cases.append(("", template, keywords[None]))
    for kind, templates in _CONTEXT_DEPENDENT_TEMPLATES.items():
        for template in templates:
            cases += [
                (kind, template, keywords[kind]),
                ("", template, ""),
                ("", template, keywords[None]),
            ]
    return cases
