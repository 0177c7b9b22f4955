"""Token alignment between two tokenizers, for cross-vocabulary distillation and embedding transfer."""
