"""Made-up texts for the tests of the training-data operators."""

import random

WORDS = {
    "en": "the house stands near water and people walk along that road with their dogs each morning".split(),
    "de": "das haus steht am wasser und die leute gehen über diese straße mit ihren hunden jeden morgen".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Random word salad; numbered words keep texts apart."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", str(rng.randrange(200))]) for _ in range(words))


def connected(nodes, links):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
