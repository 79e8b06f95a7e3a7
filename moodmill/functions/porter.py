"""The Porter stemmer (1980, with common extensions) as a Spark SQL expression.

Each step of the algorithm is a ``transform`` that rewrites the word bound to ``w``, which keeps
the expression size linear in the number of steps. Groups of steps are skipped when their suffixes
cannot match, and a rule's condition is evaluated only for words with its suffix. Stemming runs
entirely in the JVM and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exceptions that the rules would stem incorrectly.
IRREGULAR_STEMS = {
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "innings": "inning",
    "outings": "outing",
    "cannings": "canning",
}
INVARIANT_WORDS = "sky news inning outing canning howe proceed exceed succeed".split()

# Suffix replacements for steps 2, 3 and 4.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "fulli": "ful",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split(),
    "",
)

# Input is lowercased, so "Y" can represent a y that acts as a consonant.
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
# Marks a stem that may need cleanup after -ed or -ing is removed. Never occurs in a token.
_CUT_MARKER = "+"

# Conditions on the stem before a suffix. Porter's measure counts its vowel-consonant sequences.
_MEASURE_ABOVE_0 = f"^{_CONSONANT}*+{_VOWEL}++{_CONSONANT}"
_MEASURE_ABOVE_1 = f"{_MEASURE_ABOVE_0}++{_VOWEL}++{_CONSONANT}"
_SHORT_SYLLABLE = f"^({_CONSONANT}++{_VOWEL}[^aeiouywxY]|{_VOWEL}{_CONSONANT})$"


def _sql_string_list(words: Iterable[str]) -> str:
    return ", ".join(f"'{word}'" for word in words)


def _replace_suffix_sql(
    suffix: str, replacement: str, condition: str = "", otherwise: str = "w"
) -> str:
    """Build SQL that replaces ``suffix`` if the preceding stem matches the ``condition`` regex."""
    stem = f"substring(w, 1, length(w) - {len(suffix)})"
    replaced = f"concat({stem}, '{replacement}')" if replacement else stem
    return (
        f"if({stem} RLIKE r'{condition}', {replaced}, {otherwise})"
        if condition
        else replaced
    )


def _build_suffix_rules(suffix_map: dict[str, str], condition: str) -> dict[str, str]:
    return {
        suffix: _replace_suffix_sql(suffix, repl, condition)
        for suffix, repl in suffix_map.items()
    }


def _suffix_endings_sql(suffixes: Iterable[str]) -> str:
    return _sql_string_list(sorted({suffix[-2:] for suffix in suffixes}))


def _longest_suffix_sql(rules: dict[str, str]) -> str:
    """Build SQL that applies only the rule for the longest matching suffix."""
    suffixes = sorted(rules, key=len, reverse=True)
    cases = " ".join(
        f"WHEN endswith(w, '{suffix}') THEN {rules[suffix]}" for suffix in suffixes
    )
    if len(rules) > 5:
        cases = f"WHEN substring(w, -2) NOT IN ({_suffix_endings_sql(suffixes)}) THEN w {cases}"
    return f"CASE {cases} ELSE w END"


_INFLECTION_STEPS = [
    f"if(contains(w, 'y'), regexp_replace(w, '(^|{_VOWEL})y', '$1Y'), w)",
    # Step 1a: strip plural suffixes.
    _longest_suffix_sql(
        {
            "sses": _replace_suffix_sql("sses", "ss"),
            "ies": _replace_suffix_sql(
                "ies", "ie", "^.$", otherwise=_replace_suffix_sql("ies", "i")
            ),
            "ss": "w",
            "s": _replace_suffix_sql("s", ""),
        }
    ),
    # Step 1b: strip participle suffixes, then restore -e or reduce a double consonant as needed.
    _longest_suffix_sql(
        {
            "ied": _replace_suffix_sql(
                "ied", "ie", "^.$", otherwise=_replace_suffix_sql("ied", "i")
            ),
            "eed": _replace_suffix_sql("eed", "ee", _MEASURE_ABOVE_0),
            "ed": _replace_suffix_sql("ed", _CUT_MARKER, _VOWEL),
            "ing": _replace_suffix_sql("ing", _CUT_MARKER, _VOWEL),
        }
    ),
    rf"""CASE
        WHEN NOT endswith(w, '{_CUT_MARKER}') THEN w
        WHEN w RLIKE r'(?:([^aeiouylsz])\1|yY).$' THEN substring(w, 1, length(w) - 2)
        ELSE {_replace_suffix_sql(_CUT_MARKER, "e", f"(at|bl|iz)$|{_SHORT_SYLLABLE}", otherwise=_replace_suffix_sql(_CUT_MARKER, ""))}
    END""",
    # Step 1c: replace a final y with i after a consonant.
    _longest_suffix_sql({"y": _replace_suffix_sql("y", "i", f".{_CONSONANT}$")}),
]
_DERIVATION_STEPS = [
    # Step 2: reduce double suffixes to single ones.
    _longest_suffix_sql({"alli": _replace_suffix_sql("alli", "al", _MEASURE_ABOVE_0)}),
    _longest_suffix_sql(
        _build_suffix_rules(DOUBLE_SUFFIXES, _MEASURE_ABOVE_0)
        | {"logi": _replace_suffix_sql("ogi", "og", _MEASURE_ABOVE_0)}
    ),
    # Step 3: shorten or strip derivational suffixes.
    _longest_suffix_sql(_build_suffix_rules(DERIVATIONAL_SUFFIXES, _MEASURE_ABOVE_0)),
]
_FINAL_STEPS = [
    # Step 4: strip remaining suffixes from stems with measure > 1.
    _longest_suffix_sql(
        _build_suffix_rules(RESIDUAL_SUFFIXES, _MEASURE_ABOVE_1)
        | {"ion": _replace_suffix_sql("ion", "", f"{_MEASURE_ABOVE_1}.*(?<=[st])$")}
    ),
    # Step 5: strip a final e and reduce a final ll to l.
    _longest_suffix_sql(
        {"e": _replace_suffix_sql("e", "", f"^(?!{_SHORT_SYLLABLE}){_MEASURE_ABOVE_0}")}
    ),
    _longest_suffix_sql({"ll": _replace_suffix_sql("l", "", _MEASURE_ABOVE_1)}),
]


def _apply_steps_sql(words: str, steps: Iterable[str]) -> str:
    """Build SQL that applies ``steps`` in order to each element of the ``words`` array."""
    for step in steps:
        words = f"transform({words}, w -> {step})"
    return words


def _stem_sql() -> str:
    """Build SQL that stems the lowercase token bound to ``word``."""
    is_inflected = " OR ".join(
        f"endswith(word, '{suffix}')" for suffix in ("s", "ed", "ing")
    )
    inflection_sql = f"""if({is_inflected} OR contains(word, 'y'),
        {_apply_steps_sql("array(word)", _INFLECTION_STEPS)}, array(word))"""
    derivation_suffixes = ["logi", *DOUBLE_SUFFIXES, *DERIVATIONAL_SUFFIXES]
    derivation_sql = f"""if(substring(w, -3) IN ({_sql_string_list(sorted({suffix[-3:] for suffix in derivation_suffixes}))}),
        {_apply_steps_sql("array(w)", _DERIVATION_STEPS)}[0], w)"""
    all_steps_sql = _apply_steps_sql(inflection_sql, [derivation_sql, *_FINAL_STEPS])
    suffixes = ["ed", "ing", "ll", *derivation_suffixes, *RESIDUAL_SUFFIXES]
    exceptions = IRREGULAR_STEMS | {word: word for word in INVARIANT_WORDS}
    return f"""CASE
        WHEN NOT (endswith(word, 's') OR endswith(word, 'e') OR endswith(word, 'y')
            OR substring(word, -2) IN ({_suffix_endings_sql(suffixes)})) OR length(word) <= 2 THEN word
        WHEN word IN ({_sql_string_list(exceptions)})
            THEN map({", ".join(map(_sql_string_list, exceptions.items()))})[word]
        ELSE replace({all_steps_sql}[0], 'Y', 'y')
    END"""


def stem_all(tokens: str) -> Column:
    """Lowercase and stem each element of ``tokens``, an array column name or SQL expression."""
    return F.expr(
        f"transform(transform({tokens}, token -> lower(token)), word -> {_stem_sql()})"
    )


def fill_missing_stems(entries: str) -> Column:
    """Return the stems for an array of (token, stem) structs, computing only the null ones."""
    stem_expr = f"transform(array(lower(entry.token)), word -> {_stem_sql()})[0]"
    return F.expr(f"transform({entries}, entry -> coalesce(entry.stem, {stem_expr}))")
