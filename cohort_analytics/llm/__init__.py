"""Preparing text corpora for language-model training.

Each module holds one operator (``DataFrame -> DataFrame``) and the job that
applies it to the tables of a folder:

* ``licenses`` - license notices found by conditional compression.
* ``neighbours`` - nearest vectors through a multi-index of binary codes.
* ``packing`` - documents packed into fixed-length token sequences.
* ``quality_rules`` - robust outlier rejection per language and source.
* ``warc`` - web archives written, and read back from any split.
* ``line_dedup`` - lines that too many pages of a site repeat.
* ``quality_model`` - a trained text quality classifier.
* ``chat`` - conversations formatted for training, with a loss mask.
* ``bpe`` - byte-level BPE for texts of any length.
* ``near_dup`` - near-duplicate groups from MinHash collisions.
* ``toxicity`` - abusive terms, misspelt or not, weighed by how they are used.
* ``alignment`` - tokens of two tokenizers that stand for the same bytes.
* ``spelling`` - words one edit apart and the usual form of each.
"""
