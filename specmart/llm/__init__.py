"""Operations on text and vector corpora for preparing language-model training data."""
