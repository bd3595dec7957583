"""Text preprocessing for language model training: cleaning, deduplication, mixing, formatting and sharding.

Operators take DataFrames. Documents are identified by the composite key (``doc_id``, ``text``), so null or
duplicate IDs never mix up the results for different texts. The rest of casecast does not depend on this package.
"""
