"""Preparing text for language-model training: one module per operation.

- ``near_duplicates``: word-shingle Jaccard join and its groups.
- ``sharding``: shards of nearly equal bytes.
- ``pieces``: merge-type subword encoding and decoding.
- ``preferences``: prompt and completions of chosen and rejected conversations.
- ``fingerprints``: paragraph sketches that subtract between versions.
- ``quality``: rule counts and a target-against-corpus word score.
- ``token_counts``: tokens attributed to the sections of a document.
- ``language``: language of a text by cross-parsing.
- ``mixing``: sources mixed to target weights.
- ``url_filters``: allow and block rules over URLs.
- ``conversation_trie``: the tree of conversations that begin alike.
- ``spelling``: spelling variants of frequent words.
- ``toxicity``: toxicity scores learned without clean labels.

``jobs`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Python workers may not have this package installed: ship its functions with
# the tasks instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
