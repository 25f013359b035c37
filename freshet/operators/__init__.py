"""DataFrame -> DataFrame building blocks: cleaning, search, ledger, history, ranking."""
