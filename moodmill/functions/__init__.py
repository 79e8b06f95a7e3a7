"""Column expressions for tokenization, stemming, JSON parsing, emotion labels and UTC times."""
