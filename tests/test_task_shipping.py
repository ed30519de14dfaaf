"""Python tasks run without the package installed on the workers."""

import os
import subprocess
import sys
import textwrap


def test_python_tasks_carry_package_code(tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from vidpulse.session import build_session
        from vidpulse.operators.classify import classify_text, lexicon_model_factory
        spark = build_session(master="local[2]")
        df = spark.createDataFrame([(1, "good"), (2, "bad")], "k long, t string")
        out = classify_text(df, "t", lexicon_model_factory({{"good": 2.0, "bad": -2.0}}), ["neg", "neu", "pos"])
        print(sorted((r.k, r.sentiment_pred) for r in out.collect()))
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    res = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=600)
    assert "[(1, 'pos'), (2, 'neg')]" in res.stdout, res.stderr[-2000:]
