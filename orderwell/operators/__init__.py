"""Generic table operators: joins with checked broadcasts, upserts, history and checks."""
