"""Operators that prepare a corpus of documents for training language models.

| Module | Purpose |
| --- | --- |
| `language_id` | detect each text's language |
| `near_duplicates` | group exact and near duplicates |
| `decontamination` | find passages that overlap with benchmarks |
| `pseudonyms` | pseudonymize personal data while preserving its format |
| `toxicity`, `quality` | score texts with classifiers trained on few labels |
| `language_model` | score texts by their likelihood |
| `inner_products` | run exact inner-product search over embeddings |
| `tokenizing`, `packing` | tokenize texts and pack them into training sequences |
| `sharding` | split a corpus into shards of equal size |
| `alignment` | align the tokens of two tokenizers |
| `vector_codes` | quantize embeddings into compact codes |
| `mixing` | mix sources according to target weights |
"""

import sys

from pyspark import cloudpickle

# Pickle the numerical kernels by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
