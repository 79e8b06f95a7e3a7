"""A character-based reference Porter stemmer, independent of the library's regex patterns."""

from functools import cache

IRREGULAR_STEMS = dict(
    pair.split(">")
    for pair in (
        "skies>sky dying>die lying>lie tying>tie innings>inning outings>outing cannings>canning "
        "sky>sky news>news inning>inning outing>outing canning>canning howe>howe "
        "proceed>proceed exceed>exceed succeed>succeed"
    ).split()
)
STEP_2_SUFFIXES = dict(
    pair.split(">")
    for pair in (
        "ational>ate tional>tion enci>ence anci>ance izer>ize bli>ble alli>al entli>ent eli>e "
        "ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous "
        "aliti>al iviti>ive biliti>ble fulli>ful logi>log"
    ).split()
)
STEP_3_SUFFIXES = dict(
    pair.split(">")
    for pair in "icate>ic ative> alize>al iciti>ic ical>ic ful> ness>".split()
)
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def shape(word):
    """Encode the word as a string of "v" for vowels and "c" for consonants."""
    letter_types = []
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and letter_types[-1:] == ["c"])
        letter_types.append("v" if is_vowel else "c")
    return "".join(letter_types)


def measure(word):
    return shape(word).count("vc")


def ends_with_short_syllable(word):
    return shape(word) == "vc" or (
        shape(word).endswith("cvc") and word[-1] not in "wxy"
    )


def split_suffix(word, suffixes):
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word.removesuffix(suffix), suffix


def strip_plural_suffix(word):
    if word.endswith("ies") and len(word) == 4:
        return word[:-1]
    if word.endswith(("sses", "ies")):
        return word[:-2]
    return word if word.endswith("ss") else word.removesuffix("s")


def strip_participle_suffix(word):
    base, suffix = split_suffix(word, ["ied", "eed", "ed", "ing"])
    if suffix == "ied":
        return base + ("ie" if len(word) == 4 else "i")
    if suffix == "eed":
        return base + "ee" if measure(base) else word
    if not suffix or "v" not in shape(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] == base[-1] * 2 and shape(base)[-1] == "c":
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if measure(base) == 1 and ends_with_short_syllable(base) else base


@cache
def stem(token):
    word = token.lower()
    if len(word) <= 2 or word in IRREGULAR_STEMS:
        return IRREGULAR_STEMS.get(word, word)
    word = strip_participle_suffix(strip_plural_suffix(word))
    if word.endswith("y") and len(word) > 2 and shape(word)[-2] == "c":
        word = word[:-1] + "i"
    if word.endswith("alli") and measure(word[:-4]):
        word = word[:-2]
    for replacements in (STEP_2_SUFFIXES, STEP_3_SUFFIXES):
        base, suffix = split_suffix(word, replacements)
        if suffix and measure(base + "l" if suffix == "logi" else base):
            word = base + replacements[suffix]
    base, suffix = split_suffix(word, STEP_4_SUFFIXES)
    if measure(base) > 1 and (suffix != "ion" or base[-1] in "st"):
        word = base
    base = word.removesuffix("e")
    if measure(base) > 1 or (measure(base) == 1 and not ends_with_short_syllable(base)):
        word = base
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word
