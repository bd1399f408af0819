from tonewheel.cli import main

main()
