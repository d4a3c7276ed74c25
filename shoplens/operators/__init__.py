"""DataFrame -> DataFrame operators: preparation, index, search, ranking, model, picks, texts."""
