"""Operators that prepare text for training language models.

``near_duplicates``  near-duplicate clustering with BagMinHash
``html_extraction``  main-content extraction from web pages using per-host wrapper induction
``quality``          a classifier over hashed word and character n-grams
``sharding``         a consistent-hash ring with bounded loads
``url_filter``       allow and block rules, backed by empirical-Bayes host reputation
``top_k``            exact inner-product search by histogram selection
``decontamination``  benchmark overlap detection with Wu-Manber search
``mixing``           weighted sampling of sources to token budgets
``licenses``         license text and notice detection using winnowing and banded alignment
``chat``             conversion of conversations to token-budgeted training windows with loss masks
``vector_codes``     vector quantization to one byte per subvector using per-dimension value dictionaries
``quality_rules``    rule-based filters for documents, and for hosts using smoothed failure rates
``periodic_runs``    detection of consecutively repeated words with seed-and-extend
``queries``          jobs that run each operator on a data directory
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy, pandas and PyArrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
