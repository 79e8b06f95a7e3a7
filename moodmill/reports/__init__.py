"""Read-only analyses of posts, authors, topics and the lexicon."""
