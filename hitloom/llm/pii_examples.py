"""Generate training examples for the tagger by inserting synthetic PII into ordinary text.

Corpora have no labelled spans, and labelling them would mean handling real people's data. Synthetic
mentions teach the same two things: which contexts signal PII, and that a value identified once is PII
throughout the document. Hard negatives, which resemble PII but are not, are inserted as well.
"""

import re
import string
from collections.abc import Sequence
from random import Random

from hitloom.llm.pii_patterns import Span, passes_luhn
from hitloom.llm.pii_tagger import ABBREVIATIONS, CUE_WORDS

# A mention is (prefix, value, kind), where kind is None if the value is not PII.
_Mention = tuple[str, str, str | None]

_NON_PII_PREFIXES = ("", "", "order ", "page ", "in ", "version ", "commit ", "since ")


def generate_training_examples(
    background_texts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Return `count` texts with labelled PII spans, built from `background_texts`, which should contain no PII."""
    random, examples = Random(seed), []
    for i in range(count):
        generators = random.sample(
            [
                _fake_person_mentions,
                _fake_person_mentions,
                _fake_phone_mentions,
                _fake_card_mentions,
                _fake_secret_mentions,
                _fake_place_mentions,
                _fake_number_mentions,
                _fake_number_mentions,
            ],
            3,
        )
        background_text = (
            background_texts[i % len(background_texts)] if background_texts else ""
        )
        examples.append(
            _insert_mentions(
                background_text,
                [mention for generate in generators for mention in generate(random)],
                random,
            )
        )
    return examples


def _insert_mentions(
    background_text: str, mentions: list[_Mention], random: Random
) -> tuple[str, list[Span]]:
    parts: list[_Mention] = [
        ("", word, None) for word in re.findall(r"\S+\n?", background_text)
    ]
    for mention in mentions:
        position = random.randint(0, len(parts))
        parts[position:position] = [mention, ("", _random_word(random), None)]
    text, spans = "", []
    for prefix, value, kind in parts:
        text += prefix + value
        if kind:
            spans.append(Span(kind, len(text) - len(value), len(text)))
        text += "" if value.endswith("\n") else " "
    return text, spans


def _fake_person_mentions(random: Random) -> list[_Mention]:
    given_name = _random_word(random).title()
    family_name = _random_word(random).title()
    variants = [f"{given_name} {family_name}", family_name]
    if random.random() < 0.3:
        anchor_mention = (
            "",
            f"{given_name}.{family_name}@{_random_word(random)}.example".lower(),
            "email",
        )
    else:
        anchor_mention = (_random_cue("name", random), random.choice(variants), "name")
    return [
        anchor_mention,
        *(("", random.choice(variants), "name") for _ in range(random.randint(0, 3))),
    ]


def _fake_phone_mentions(random: Random) -> list[_Mention]:
    area_code = _random_digits(3, random)
    local_number = f"{_random_digits(3, random)}-{_random_digits(4, random)}"
    variants = [
        f"({area_code}) {local_number}",
        f"{area_code}-{local_number}",
        local_number,
        f"0{area_code}{local_number}".replace("-", ""),
    ]
    international_mention = (
        "",
        f"+{random.randint(1, 99)} {random.choice(variants)}",
        "phone",
    )
    anchor_mention = random.choice(
        [
            international_mention,
            (_random_cue("phone", random), random.choice(variants), "phone"),
        ]
    )
    return [
        anchor_mention,
        *(("", random.choice(variants), "phone") for _ in range(random.randint(0, 2))),
    ]


def _fake_card_mentions(random: Random) -> list[_Mention]:
    payload = _random_digits(15, random)
    card_number = next(
        payload + check_digit
        for check_digit in string.digits
        if passes_luhn(payload + check_digit)
    )
    formatted = random.choice(["", " ", "-"]).join(re.findall("....", card_number))
    return [
        ("", formatted, "card"),
        (random.choice(["", _random_cue("card", random)]), card_number[-4:], "card"),
    ]


def _fake_secret_mentions(random: Random) -> list[_Mention]:
    secret = _random_secret(random)
    return [
        (_random_cue("secret", random), secret, "secret"),
        *[("", secret, "secret")] * random.randint(0, 2),
    ]


def _fake_place_mentions(random: Random) -> list[_Mention]:
    names = [
        " ".join(_random_word(random).title() for _ in range(random.randint(1, 2)))
        for _ in range(3)
    ]
    return [
        ("", name, None)
        for name in [*names, _random_word(random).upper()]
        for _ in range(random.randint(1, 4))
    ]


def _fake_number_mentions(random: Random) -> list[_Mention]:
    grouped_digits = random.choice("-. ").join(
        _random_digits(random.randint(1, 4), random)
        for _ in range(random.randint(2, 4))
    )
    values = [
        _random_digits(4, random),
        _random_digits(random.randint(1, 20), random),
        grouped_digits,
        _random_secret(random),
        f"b{grouped_digits[0]}",
    ]
    sampled = random.sample(values, 3)
    return [
        (random.choice(_NON_PII_PREFIXES), value, None)
        for value in sampled
        for _ in range(random.randint(1, 3))
    ]


def _random_cue(kind: str, random: Random) -> str:
    word = random.choice(CUE_WORDS[kind])
    return word + (". " if word in ABBREVIATIONS else random.choice([" ", ": ", " = "]))


def _random_word(random: Random) -> str:
    return "".join(
        random.choice("bdfgklmnprstvz") + random.choice("aeiou")
        for _ in range(random.randint(2, 4))
    )


def _random_digits(count: int, random: Random) -> str:
    return "".join(random.choices(string.digits, k=count))


def _random_secret(random: Random) -> str:
    alphabet = random.choice(
        [string.hexdigits.lower(), string.ascii_letters + string.digits]
    )
    return "".join(random.choices(alphabet, k=random.randint(7, 40))) + "a1"
