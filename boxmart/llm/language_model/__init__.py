"""A hierarchical Pitman-Yor bigram language model (Teh, 2006) for scoring documents by perplexity.

Each context word has a Chinese restaurant process over the words that follow it. These restaurants share a parent,
which has one customer per child table and backs off to a uniform distribution. ``seating`` implements the Gibbs
sampling steps, ``training`` runs them over the corpus, ``scoring`` averages predictions across samples, and ``blocks``
shards and serialises the counts exchanged between tasks.
"""
