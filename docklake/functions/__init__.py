"""Column expressions for JSON type coercion, time and geometry, plus a few Python functions run on executors."""
