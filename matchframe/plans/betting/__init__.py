"""Grade logged predictions as bets and compute their hypothetical returns."""
