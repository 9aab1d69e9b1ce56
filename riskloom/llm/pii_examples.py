"""Generate a small labelled training set for the default PII tagger. All names and numbers are synthetic.

Each line embeds one phrase in filler words. Filler and names are built from random syllables so that the tagger
learns word shapes and context cues rather than vocabulary. For better accuracy, train on annotated lines from
your own corpus.
"""

import random
import re
import string

from riskloom.llm.pii_patterns import Span

# Templates for each entity kind. `#` is a digit, `^` a capitalised word, `~` a lower-case word, `%` a common
# first name and `&` a street suffix.
ENTITY_TEMPLATES = {
    "name": ("^ ^", "% ^"),
    "address": ("# ^ &", "## ^ &", "### ^ &", "#### ^ &", "### ^ ^ &"),
    "ssn": ("###-##-####",),
    "telephone": ("(###) ###-####", "###-###-####", "###.###.####"),
    "mailbox": (
        "~ [at] ~ [dot] com",
        "~.~ (at) ~ (dot) org",
        "~ at ~ dot com",
        "~ AT ~ DOT net",
        "~[at]~[dot]org",
    ),
}
# Phrases that precede each entity kind; an empty cue means the format is recognisable without context.
CONTEXT_CUES = {
    "name": (
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Dear",
        "my name is",
        "Name:",
        "signed by",
        "Regards,",
        "contact",
    ),
    "address": ("", "lives at", "Address:", "send it to"),
    "ssn": ("", "SSN", "social security number"),
    "telephone": ("", "call", "Phone:", "reach me on"),
    "mailbox": ("", "write to", "Email:"),
}
FIRST_NAMES = "Anna David James Jane John Maria Mary Michael Robert Sarah".split()
STREET_SUFFIXES = "Street St Road Rd Avenue Ave Lane Drive Boulevard".split()
# Non-PII phrases that resemble PII.
HARD_NEGATIVE_TEMPLATES = (
    "~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~ ~",
    "^ ^",
    "^ ^ ^ ^ ^ ^ ^ ^ ^ ^",
    "the ^ ^ ^, version #.",
    "under the ^ ^, ^ #.#.",
    "Copyright (c) #### ^ ^.",
    "in #### ^ ~",
    "### ~ ~",
    "## ^ ~",
    "on ####-##-##",
    "pages ###-###",
    "order ##########",
    "release #.##.#",
    "###.###.###.###",
    "#### #### #### ####",
    "the name is ~",
    "contact the ~",
    "signed by the ~",
    "~ at ~ ~",
    "~. ^ &. ^",
    "the ~ road ~",
)
FUNCTION_WORDS = "a an and at by for in is it me my of on the to".split()

_SYLLABLES = [consonant + vowel for consonant in "bfgklmnprvz" for vowel in "aeiou"]


def generate_synthetic_examples(
    n_lines: int = 1500, seed: int = 7
) -> list[tuple[str, list[Span]]]:
    """Generate (line, spans) examples, about 60% of which contain PII."""
    rng, examples = random.Random(seed), []
    for _ in range(n_lines):
        filler, suffix = (
            _generate_filler(rng),
            f"{rng.choice(['', '', ',', '.'])} {_generate_filler(rng)}".rstrip(),
        )
        if rng.random() < 0.4:
            examples.append(
                (
                    f"{filler} {_render_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)}{suffix}".lstrip(),
                    [],
                )
            )
            continue
        kind = rng.choice(["name", "name", "name", *ENTITY_TEMPLATES])
        template, cue = rng.choice(ENTITY_TEMPLATES[kind]), rng.choice(
            CONTEXT_CUES[kind]
        )
        if template.startswith("%") and rng.random() < 0.7:
            cue = ""
        elif cue.endswith(".") and rng.random() < 0.4:
            template = "^"
        prefix = "".join(f"{part} " for part in (filler, cue) if part)
        entity = _render_template(template, rng)
        examples.append(
            (prefix + entity + suffix, [(kind, len(prefix), len(prefix) + len(entity))])
        )
    return examples


def _render_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    generators = {
        "#": lambda: str(rng.randrange(10)),
        "^": lambda: generate_word().capitalize(),
        "~": generate_word,
        "%": lambda: rng.choice(FIRST_NAMES),
        "&": lambda: rng.choice(STREET_SUFFIXES),
    }
    return re.sub("[#^~%&]", lambda match: generators[match[0]](), template)


def _generate_filler(rng: random.Random) -> str:
    """Generate a few filler words in very short sentences, with occasional upper case, stray punctuation or repetition."""
    words, is_sentence_start = [], rng.random() < 0.5
    for _ in range(rng.randint(0, 5)):
        word = rng.choice(
            [_render_template("~", rng)] * 5
            + [rng.choice(FUNCTION_WORDS)] * 4
            + [rng.choice("aioy")]
        )
        word = (
            word.upper()
            if rng.random() < 0.08
            else word.capitalize() if is_sentence_start else word
        )
        if rng.random() < 0.1:
            word = rng.choice([word, word, ""]) + rng.choice(
                string.punctuation
            ) * rng.randint(1, 3)
        word += rng.choice(["", "", "", "", "", ",", ".", ".", ".", "!"])
        words += [word] * (rng.randint(5, 12) if rng.random() < 0.03 else 1)
        is_sentence_start = words[-1].endswith((".", "!"))
    return " ".join(words)
