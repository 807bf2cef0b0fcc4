"""Table operators: cleaning, uploads, profiling, features and ranking."""
