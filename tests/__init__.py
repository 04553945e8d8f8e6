import os

# The brute-force refits solve thousands of small linear systems. On a busy machine, extra BLAS threads slow them down.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
