"""Landed inputs: table readers, dataset conformers and response flatteners."""
