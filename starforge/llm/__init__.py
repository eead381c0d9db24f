"""Preparing text corpora for language-model training: de-duplication,
labelling, mixing, packing and training-order output, as Spark jobs."""
