import random


def words(seed: int, n: int) -> str:
    """Made-up words for tests; the same seed gives the same text."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(3, 7))) for _ in range(n))
