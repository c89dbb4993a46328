from tagrip.cli import main

main()
