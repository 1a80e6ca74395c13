"""Exact Jaccard similarity self-join on document word shingles, using set-relation skipping."""

from signalwatch.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from signalwatch.llm.jaccard.skipping import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "similar_pairs", "similarity_classes"]
