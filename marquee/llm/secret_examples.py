"""Made-up texts with labelled secrets, to train the secret scan where no reviewed findings are at hand.

Each text holds one item between ordinary words: a random key in one of many formats, or
something that only looks like one (a card or order number, a date, an identifier, a path, a
UUID).  Keys stand with and without a telling word before them, and so do the others, so the item itself has to decide.
"""

from __future__ import annotations

import random
import string

SYLLABLES = "the tion ing er an on re at en or is al te ar st in le de ou un ge ich ein eau ment que les los ado por con ver ung heit".split()
# Consonants that begin or end syllables in European languages.
ONSETS = "b bl br c ch cl cr d dr f fl fr g gl gr h j k kl kn l m n p pf pl pr qu r s sch sh sk sp st str t th tr v w wh x y z zw".split()
CODAS = "b ble ch ck d f ft g ght k l ld ll lt m mp n nd ng nt p pf r rd rk rn rt s sh ss st t th ts tz x".split()
VOWELS = "a e i o u y ai au ea ee ei eu ie io oo ou ui".split()
LEADS = ("", "", "", "use ", "key: ", "id ", "see ", "auth=", "value = ", '"', "'", "(", "export KEY=", "number ", "> ")
ALNUM, HEX = string.ascii_letters + string.digits, "0123456789abcdef"


class ExampleMaker:
    def __init__(self, seed: int):
        self.draw = random.Random(seed)

    def some(self, alphabet: str, low: int, high: int) -> str:
        return "".join(self.draw.choices(alphabet, k=self.draw.randint(low, high)))

    def word(self, low: int = 1, high: int = 5) -> str:
        pick = self.draw.choice
        syllable = lambda: pick(SYLLABLES) if pick((0, 1)) else pick((*ONSETS, "")) + pick((*VOWELS, *VOWELS, "")) + pick((*CODAS, *[""] * 30))
        word = "".join(syllable() for _ in range(self.draw.randint(low, high)))
        return self.draw.choice((word, word, word.capitalize(), word.upper()))

    def words(self, low: int, high: int, between: str = " ") -> str:
        return between.join(self.word() for _ in range(self.draw.randint(low, high)))

    def key(self) -> str:
        """A random credential."""
        upper = string.ascii_uppercase + string.digits
        kinds = (
            lambda: self.some(ALNUM, 16, 64),
            lambda: self.some(ALNUM + "+/", 22, 64) + self.draw.choice(("", "=", "==")),
            lambda: self.some(ALNUM + "_-", 20, 50),
            lambda: self.some(HEX, 24, 64),
            lambda: self.some(upper, 16, 40),
            lambda: f"{self.some(string.ascii_lowercase, 2, 4)}{self.draw.choice('_-')}{self.some(ALNUM, 20, 40)}",
            lambda: f"{self.some(string.ascii_lowercase, 2, 4)}_{self.draw.choice(('live', 'test', 'prod'))}_{self.some(ALNUM, 20, 40)}",
        )
        return self.draw.choice(kinds)()

    def lookalike(self) -> str:
        """Something long that is no credential."""
        digits = lambda n: self.some(string.digits, n, n)
        small = lambda: self.word().lower()
        kinds = (
            lambda: digits(16),
            lambda: "-".join(digits(4) for _ in range(4)),
            lambda: self.some(string.digits, 8, 24),
            lambda: self.some(string.digits, 12, 19),
            lambda: f"{small()}-{digits(5)}-{digits(5)}-{small()}",
            lambda: f"{self.some(string.ascii_uppercase, 2, 4)}-20{digits(2)}-{digits(6)}",
            lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}T{digits(6)}",
            lambda: "-".join(self.some(HEX, n, n) for n in (8, 4, 4, 4, 12)),
            lambda: "/".join(small() + self.draw.choice(("", "", digits(1))) for _ in range(self.draw.randint(2, 9))),
            lambda: small() + "".join(small().capitalize() for _ in range(self.draw.randint(1, 4))),
            lambda: self.words(2, 5, "_").lower() + self.draw.choice(("", digits(2))),
            lambda: self.words(2, 5, "_").upper(),
            lambda: self.words(2, 5, "-"),
            lambda: self.word(4, 9),
            lambda: self.some(HEX, 8, 10),
        )
        return self.draw.choice(kinds)()


def labelled_texts(n: int, seed: int = 5) -> list[tuple[str, list[tuple[int, int]]]]:
    """``n`` texts, each with the spans of its secrets; every other one has one."""
    make, texts = ExampleMaker(seed), []
    for i in range(n):
        before = f"{make.words(0, 8)} {make.draw.choice(LEADS)}"
        item = make.lookalike() if i % 2 else make.key()
        after = make.draw.choice((" ", " ", "\n", '" ', ", ", ") ", ". "))
        spans = [] if i % 2 else [(len(before), len(before) + len(item))]
        texts.append((f"{before}{item}{after}{make.words(0, 8)}", spans))
    return texts
