import random
import re

import numpy as np
from tidemark.llm.suffixes import longest_repeats


def _longest_by_hand(s, i):
    return max((n for j in range(len(s)) if j != i for n in [next((k for k in range(len(s)) if max(i, j) + k >= len(s)
                or s[i + k] != s[j + k]), 0)]), default=0)


def test_longest_repeats_match_a_search_of_all_pairs():
    rng = random.Random(3)
    for n in range(0, 40):
        s = np.array([rng.randrange(3) for _ in range(n)], dtype=np.int64)
        assert longest_repeats(s).tolist() == [_longest_by_hand(s, i) for i in range(n)]
