"""DataFrame operators: prepare, profile, contract, validate, features, model, evaluate, registry."""
