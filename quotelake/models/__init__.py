"""Models trained on the stored fact tables. Fitted parameters are persisted in a store under `models/`."""
