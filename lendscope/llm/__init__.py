"""Preparation of text corpora for training language models.

Each module holds one step as functions over DataFrames or columns:

* ``word_bpe``         - byte-pair encoding and decoding over tries of distinct words
* ``token_files``      - compact files of token ids
* ``simhash``          - groups of near-copies by fingerprint
* ``vectors``          - nearest neighbours by one-bit codes
* ``decontamination``  - documents that hold test passages
* ``url_lists``        - URL lists as they stood when a page was fetched
* ``language``         - language identification
* ``lines``            - removal of repeated lines
* ``web_archive``      - web records in WARC files that store large payloads once
* ``ngram_model``      - log-probability of texts under an n-gram model
* ``vector_codes``     - short codes for vectors, by codebooks for their parts
* ``token_alignment``  - how the tokens of two tokenizers correspond
* ``secret_scan``      - passwords, keys and other random-looking strings
* ``jobs``             - runs of these steps over the tables of a folder

Steps leave every other column of their input alone and never need the whole
corpus, or a whole group of copies, in one task or on the driver.
"""
