"""Labelled strings with letters and digits: made-up credentials of each kind, and host names, paths and the like, which are none."""

from __future__ import annotations

import random
import string

_WORDS = """about access account archive article backup before between black blog book branch business calendar category
center change chapter city client cloud color comment common company config contact content country customer data date
default design detail direct document download east edition email energy event example family field file final first
forum free from gallery garden general global green group guide health history home house image index info item journal
kitchen label language level library light list local mail main market media member message mobile model month music
network news north number office online order page paper part people phone photo picture place point post press price
print product profile project public quality question record region release report result review river room sample
school search season section server service shop site small sound source south spring start station status store
street student style summer support system table team test text thread time title topic travel update user value
version video view water week west white window winter work world year""".split()
_ENDS = ["com", "org", "net", "de", "fr", "es", "co.uk", "io"]
_KINDS = ["html", "jpg", "png", "pdf", "txt", "csv", "php", "tar.gz", "py", "xml"]


def ordinary_strings(number: int = 600) -> list[str]:
    """Always the same strings, all different, in equal parts of each form."""
    rng = random.Random(11)
    word = lambda: rng.choice(_WORDS)
    some = lambda joint, least, most: joint.join(word() for _ in range(rng.randint(least, most)))
    n = lambda most=999: str(rng.randint(0, most))
    date = lambda joint: joint.join([str(rng.randint(1990, 2030)), f"{rng.randint(1, 12):02}", f"{rng.randint(1, 28):02}"])
    forms = [
        lambda: f"{word()}{n(20)}.{some('-', 1, 2)}.{rng.choice(_ENDS)}",
        lambda: f"www.{some('', 1, 2)}{n(99)}.{rng.choice(_ENDS)}/{some('/', 1, 3)}",
        lambda: f"/{some('/', 1, 4)}/{word()}{n()}.{rng.choice(_KINDS)}",
        lambda: f"{some('/', 1, 2)}/{date('/')}/{some('-', 2, 6)}",
        lambda: f"{some('-', 2, 5)}-{n(9999)}",
        lambda: f"{some('_', 2, 4)}_{date(rng.choice(['', '-', '_']))}.{rng.choice(_KINDS)}",
        lambda: f"{some('-', 1, 3)}-{n(9)}.{n(20)}.{n(20)}.{rng.choice(_KINDS)}",
        lambda: "".join(word().capitalize() for _ in range(rng.randint(2, 4))) + n(),
        lambda: f"{some('_', 2, 4)}_{n(99)}".upper(),
        lambda: f"{date('-')}T{rng.randint(0, 23):02}.{rng.randint(10, 59)}.{rng.randint(10, 59)}Z",
        lambda: f"{some('', 3, 5)}{n(99)}",
        lambda: f"{word()}={some('-', 1, 3)}{n()}",
    ]
    found: dict[str, None] = {}
    while len(found) < number:
        made = forms[len(found) % len(forms)]()
        if len(made) >= 16:
            found[made] = None
    return list(found)


def made_up_credentials(number: int = 300) -> dict[str, list[str]]:
    """Always the same strings for each kind of credential; none of them was ever valid."""
    rng = random.Random(12)
    some = lambda letters, *lengths: "".join(rng.choice(letters) for _ in range(rng.choice(lengths)))
    upper, plain = string.ascii_uppercase + string.digits, string.ascii_letters + string.digits
    makers = {
        "assign": [lambda: some(plain, 20, 24, 32, 40), lambda: some(plain + "+/", 40, 44) + "=", lambda: f"{some('ps', 1)}k_{some(plain, 24, 32)}"],
        "access": [lambda: "AKIA" + some(upper, 16)],
        "hex": [lambda: some("0123456789abcdef", 32, 40, 64)],
    }
    return {kind: [makes[i % len(makes)]() for i in range(number)] for kind, makes in makers.items()}
