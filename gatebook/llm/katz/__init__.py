"""Training and scoring for an n-gram language model with Katz backoff (Katz, 1987), on any corpus.

    P(w | h) = discounted count(h, w) / count(h)     if (h, w) was seen
             = backoff(h) * P(w | h without its first word)     otherwise

Good-Turing discounting is applied to counts up to five, and each backoff weight redistributes
exactly the probability mass discounted from its history. No n-grams are pruned.
"""

from gatebook.llm.katz.model import KatzModel
from gatebook.llm.katz.scoring import score_documents
from gatebook.llm.katz.training import train

__all__ = ["KatzModel", "score_documents", "train"]
